"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import accept_quality, drop_near_duplicates, mix_to_weights, remove_repeated_passages, run

COLUMNS = "doc_id bigint, text string, source string, n_chars bigint"


def test_quality_keeps_all_without_labels(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "some text", "a", 9), (None, "more text", "a", 9), (2, None, "b", 0)], COLUMNS)
    assert sorted(accept_quality(spark, docs, str(tmp_path)).collect(), key=str) == sorted(docs.collect(), key=str)


def test_mixing_takes_each_row_by_itself(spark):
    # Of two sources of equal size, weighted 3 to 1, the first is taken twice.
    rows = [(i, f"{name} " * 40, "a", 0) for i, name in ((1, "one"), (1, "two"), (None, "three"), (None, "four"))]
    rows += [(i, "other " * 40, "b", 0) for i in range(10, 14)]
    mixed = mix_to_weights(spark, spark.createDataFrame(rows, COLUMNS), "").filter("source = 'a'").collect()
    assert Counter((r.doc_id, r.text) for r in mixed) == {(i, text): 2 for i, text, source, _ in rows if source == "a"}


def test_near_duplicates_keep_one_row_of_each_group(spark):
    same, other = "one two three four five six seven", "quite another text with words of its own"
    rows = [(None, same, "a", 0), (3, same, "b", 0), (3, same, "b", 0), (None, same, "b", 0), (3, other, "a", 0), (None, other, "a", 0), (None, None, "a", 0)]
    left = drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in left) == [("3", same), ("3", other), ("None", "None")]


def test_stages_pass_other_columns_through(spark):
    names = ["size", "words", "valid", "whole", "part", "shift", "taken", "target", "shard", "place", "source_size"]
    passage = "a passage of more than fifty bytes that two of the documents share"
    rows = [(i, text, "a", 0, *(f"{name} {i}" for name in names))
            for i, text in ((1, f"first {passage}"), (2, f"second {passage} and more"), (2, "third"), (None, "fourth"))]
    docs = spark.createDataFrame(rows, ", ".join([COLUMNS, *(f"{name} string" for name in names)]))
    for stage in (drop_near_duplicates, remove_repeated_passages, mix_to_weights):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert {r[4:] for r in left.collect()} == {r[4:] for r in rows}
    assert {r.text for r in remove_repeated_passages(spark, docs, "").collect()} == {f"first {passage}", "second and more", "third", "fourth"}


def test_whole_pipeline(spark, tmp_path):
    # Made-up documents: exact copies, a shared passage, missing and blank texts, repeated ids.
    passage = "every one of these documents carries the same long passage in its middle"
    texts = [f"{' '.join(f'w{i}x{j}' for j in range(30))} {passage}" for i in range(40)]
    rows = [(i, text, "ab"[i % 2], len(text)) for i, text in enumerate(texts)]
    rows += [(100 + i, texts[0], "a", 0) for i in range(5)] + [(200, None, "a", 0), (201, " ", None, 0), (3, "same id", "b", 7), (None, "no id", None, 5)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in pieces}
    assert not ids & {100, 101, 102, 103, 104, 200, 201}
    assert {i for i in range(40) if i % 2 == 0} <= ids
    sequences = Counter()
    for r in pieces:
        sequences[r.sequence_id] += len(r.ids) // 4
    assert max(sequences.values()) <= 2048
