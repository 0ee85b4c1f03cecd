from functools import partial

import pytest

from sitecat.llm.execution import SHUFFLE_CLEANUP_CONF, store
from sitecat.session import run_concurrently


@pytest.mark.parametrize(
    "chosen", [{}, {SHUFFLE_CLEANUP_CONF: "false"}], ids=["default", "chosen"]
)
def test_concurrent_store_preserves_session_config(spark, settings, chosen):
    settings(chosen)
    original_conf = spark.conf.getAll
    stored_dfs = run_concurrently(
        spark,
        {
            exponent: partial(store, spark.range(10**exponent), "trial")
            for exponent in range(6)
        },
    )
    assert spark.conf.getAll == original_conf
    assert all(file.endswith(".zstd.parquet") for file in stored_dfs[5].inputFiles())
