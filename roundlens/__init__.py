"""roundlens: Spark jobs for round-based match logs.

A *match* passes through numbered *rounds*; every round has a result and a
basket of *items*.  The package loads scraped match documents into two
deduplicated fact tables (``match_rounds`` and ``round_items``) and computes
reports over them: baseline counts, per-round item win rates with Wilson
intervals, item co-occurrence (lift and PMI), k-means play styles of final
baskets, clustered win-rate curves and ranked item-pair variations.

Every operator is a function from DataFrames to a DataFrame; the ``plans``
modules compose them into jobs that read tables from a folder and write
reports.  Nothing is collected to the driver beyond bounded lists (the
clustering vocabulary, an axis of round numbers, k-means centres).
"""

__version__ = "0.1.0"
