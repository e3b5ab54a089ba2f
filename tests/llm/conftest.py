from types import ModuleType

import pytest
from pyspark import cloudpickle

from tillmere.llm.kit.blocks import BLOCK_BYTES_SETTING, FAN_OUT_SETTING
from tillmere.session import scoped_settings


@pytest.fixture(params=["one shard", "relayed shards"])
def layout(request, spark):
    """Runs a test twice: as small data is laid out, and with so many blocks that packets need several shuffles."""
    settings = (
        {BLOCK_BYTES_SETTING: "20000", FAN_OUT_SETTING: "4"}
        if request.param == "relayed shards"
        else {}
    )
    with scoped_settings(spark, settings):
        yield


@pytest.fixture(autouse=True)
def self_contained_tasks(monkeypatch):
    """Fails a test whose tasks would have to import the rest of the library, which executors may not have."""
    reduce = cloudpickle.Pickler.reducer_override

    def checked(pickler, thing):
        module = (
            thing.__name__
            if isinstance(thing, ModuleType)
            else str(getattr(thing, "__module__", ""))
        )
        assert not module.startswith("tillmere") or module.startswith(
            "tillmere.llm"
        ), f"a task refers to {thing}"
        return reduce(pickler, thing)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", checked)
