"""Every job with a fixed result against its reference SQL, on two table sets.

The odd tables hold nulls, repeated rows and repeated keys.
"""

import pytest

from roundlens.plans import ingest
from tests.oracle import spark_vs_sql


def test_duplicate_files_at_scale(spark):
    """The larger batch holds files whose content repeats another file's."""
    from tests.conftest import data_root

    sf_dir = str(data_root() / "sf0.1")
    assert spark_vs_sql(ingest.duplicate_match_files(spark, sf_dir),
                        ingest.DUPLICATE_MATCH_FILES_SQL, sf_dir) > 0
