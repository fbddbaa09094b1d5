"""Tables that already have columns named like those that the operators work with."""

import pytest
from pyspark.sql import functions as F

from plover.llm import bpe, decontamination, line_dedup, quality, sharding, simhash, suffix_dedup, token_counts

NAMES = ["n_words_", "hits_", "score_", "given_", "id_", "text_", "body_", "size_", "spans_", "kept_", "kept_text_", "runs_", "n_bytes_", "ids_",
         "decoded_", "slot_", "shard_", "n_tokens_", "n_edited_", "n_encoded_", "place", "extra_row", "row_", "keep", "kept", "id_of", "print_of",
         "n_lines", "label_"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame([(1, "some words here\nand there"), (2, "other words"), (3, None)], "doc_id long, text string")
    return rows.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in NAMES]).checkpoint()


OPERATORS = {
    "decontamination": lambda d: decontamination.drop_contaminated(d, d.sparkSession.createDataFrame([(1, "x y")], "item_id long, text string")),
    "decontamination_twice": lambda d: decontamination.benchmark_hits(decontamination.benchmark_hits(d, d.selectExpr("doc_id item_id", "text")),
                                                                      d.selectExpr("doc_id item_id", "text")),
    "quality": lambda d: quality.keep_good(d, d.sparkSession.createDataFrame([], "doc_id long, quality int")),
    "suffix_dedup": suffix_dedup.drop_repeated_passages,
    "simhash": simhash.drop_near_duplicates,
    "sharding": lambda d: sharding.with_shard(sharding.with_shard(d, "doc_id", ["a", "b"]), "place", ["c"]),
    "bpe": lambda d: bpe.with_tokens(bpe.with_tokens(d, bpe.tokenizer_file()), bpe.tokenizer_file()),
    "token_counts": lambda d: token_counts.with_token_counts(
        d.withColumn("edits", F.lit(None).cast("array<struct<start:long,removed:long,added:string>>")), token_counts.rank_file()),
    "line_dedup": line_dedup.with_kept_lines,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_given_columns_stay_as_they_are(docs, name):
    found = OPERATORS[name](docs)
    assert len(set(found.columns)) == len(found.columns)
    wanted = {r.doc_id: r for r in docs.collect()}
    rows = found.select(*docs.columns).collect()
    assert len(rows) == 3
    for r in rows:
        assert [r[n] for n in NAMES] == [wanted[r.doc_id][n] for n in NAMES]
