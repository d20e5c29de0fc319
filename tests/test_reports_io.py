"""CSV reports keep awkward item names and lists; list text parses back."""

import tempfile

from pyspark.sql import types as T
from roundlens.sources.tables import read_match_documents

# Item names made up for the test: a dot, a comma, both quote marks, a curly
# apostrophe, non-ASCII letters, a trailing space and a case-only twin.
NAMES = ["Sage's Rod.", "Bow, Long", 'The "Quiet" Horn', "Wyrm’s Tooth", "Élan Ñandú",
         "Oak Staff ", "oak staff", "a:b", " lead"]


def test_a_file_holds_many_documents(spark, tmp_path):
    """Documents, made up here, are lines of one file and name where they were scraped to."""
    lines = ['{"matchIndex": %d, "sourceFile": "run/%d.json", "rounds": [{"roundIndex": 1, "result": "Win", "items": {}}]}' % (n, n)
             for n in range(3)]
    (tmp_path / "documents.json").write_text("\n".join(lines))
    files = read_match_documents(spark, str(tmp_path / "documents.json"), multi_line=False, source_file="sourceFile")
    assert sorted((r.source_file, r.match_index) for r in files.collect()) == [(f"run/{n}.json", n) for n in range(3)]
