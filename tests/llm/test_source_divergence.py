import duckdb
import pytest

from opsledger.llm import source_divergence
from opsledger.llm.queries import SOURCE_DIFFERENCES_SQL, source_differences
from tests.oracle import assert_matches

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def test_equals_sql_on_small_rows(spark):
    # Made up for the test: rare and frequent words, ties, other alphabets, missing values, a language without terms.
    words = ["Alpha", "beta", "beta2gamma", "ÄÖ", "ÄÖ", "中文", "the", "the", "the", "ZZ-top", "a'b", "é" * 300]
    rows = [(i, " ".join(words[(i * k) % 12] for k in range(i % 9)) + "." * (i % 2), ["en", "de", None][i % 3],
             ["a", "b", "c", None, "ü", "a"][i % 6 if i % 5 else 0], "x", 1) for i in range(400)]
    rows += [(i, text, "xx", source, "x", 1) for i, (text, source) in
             enumerate([(None, "a"), ("", "b"), ("12 !", None), ("once", "b")])] + [(1, "once", "one", "alone", "x", 1)]
    rows += [(5, f"tie{chr(97 + i % 26)}{chr(97 + i % 7)} filler", "tt", "p" if i % 3 else "q", "x", 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    with duckdb.connect() as db:
        documents = docs.toPandas()  # the name that the query reads
        expected = sorted(db.execute(SOURCE_DIFFERENCES_SQL).fetchall())
    found = sorted(tuple(r) for r in source_divergence.audit(docs).collect())
    assert found == expected
    assert {r[2] for r in found} == {"pair", "term"} and len(found) > 50


def test_no_documents(spark):
    assert source_divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_equals_sql_on_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(source_differences(spark, path), path, SOURCE_DIFFERENCES_SQL, ["lang", "source", "part", "item"])
