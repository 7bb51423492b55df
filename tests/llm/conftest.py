from __future__ import annotations

import pytest

#: Texts made up for these tests: empty and odd ones, repeats, and one long.
ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "one two",
    "The cat sat on the mat and looked at the dog that sat on the log",
    "The cat sat on the mat and looked at the dog that sat on the log",
    "é́ ßtraße\x1codd\x85space here İstanbul",
    "1.2.3.4.5.6.7.8 a@b.co@d.org +1 (555) 010-2000 4111 1111 1111 1111",
    "word " * 3000,
    "x" * 20_000,
    "1" * 20_000 + " " + "1.1." * 5000 + " " + "a." * 9000 + "@" + "b." * 3000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with clashing extra columns, a null id and a repeated row."""
    rows = [(i, t, f"s{i % 2}", i) for i, t in enumerate(ODD_TEXTS)] + [(5, ODD_TEXTS[5], "s1", 5), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, key long").repartition(3)


@pytest.fixture(scope="session")
def small_docs(spark, tiny_dir):
    return spark.read.parquet(f"{tiny_dir}/documents.parquet")
