"""String normalization helpers. No other cleaning is applied: case, whitespace and Unicode form are significant."""


def empty_as_null(text: str) -> str:
    return f"nullif({text}, '')"


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or contains only spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"


def blank_as_null(text: str) -> str:
    return f"CASE WHEN trim({text}) <> '' THEN {text} END"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def page_path(page: str) -> str:
    """Strip the query string and fragment from a page URL, returning null if the result is empty."""
    return empty_as_null(f"substring_index(substring_index({page}, '?', 1), '#', 1)")


def extract_viewed_product_id(event_type: str, path: str) -> str:
    """Extract the product ID from the path of a product page view."""
    prefix = "/products/"
    product_id = empty_as_null(f"substring({path}, {len(prefix) + 1})")
    return f"CASE WHEN {event_type} = 'page_view' AND startswith({path}, '{prefix}') THEN {product_id} END"


def search_term(text: str) -> str:
    """Normalize a search term by trimming, collapsing repeated spaces and lowercasing."""
    return f"lower(regexp_replace(trim({text}), '  +', ' '))"


def unescape_path(path: str) -> str:
    """Decode a percent-encoded file path, preserving literal plus signs."""
    return f"if(contains({path}, '%'), url_decode(replace({path}, '+', '%2B')), {path})"
