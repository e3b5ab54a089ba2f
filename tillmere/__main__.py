from tillmere.cli import main

raise SystemExit(main())
