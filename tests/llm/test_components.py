"""Groups that hold most of all rows are joined in parts."""

from __future__ import annotations

from pyspark.sql import functions as F

from birdstream.llm import simhash
from birdstream.llm.common import join_in_parts, part_of, parts_held
from birdstream.llm.components import connected_components


def test_every_row_finds_the_answer_of_its_group(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 2500, -1).otherwise(F.col("id")).alias("key"), "id")
    answers = rows.groupBy("key").agg(F.max("id").alias("most"), parts_held(part_of("id")).alias("parts"))
    found = {r["id"]: r["most"] for r in join_in_parts(rows, answers, "key", part_of("id")).collect()}
    assert found == {i: 2499 if i < 2500 else i for i in range(3000)}
    largest = rows.groupBy("key", part_of("id")).count().agg(F.max("count")).first()[0]
    assert largest < 100


def test_a_node_with_many_neighbours_and_a_chain(spark):
    star = [(5000, i) for i in range(2000, 3000)]
    chain = [(i, i + 1) for i in range(100, 130)]
    edges = spark.createDataFrame([*star, *chain, (7, 7), (None, 3), (129, 128)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert roots == {**{i: 2000 for i in [*range(2001, 3000), 5000]}, **{i: 100 for i in range(101, 131)}}


def test_copies_of_one_text_name_their_first(spark):
    copies = spark.range(1, 2001).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 > 0, "one text that all of them share").alias("text"))
    rows = simhash.near_duplicates(copies).groupBy("fingerprint").agg(F.count("*").alias("n"), F.max("component_id").alias("id")).collect()
    assert sorted((r["n"], r["id"]) for r in rows) == [(40, 50), (1960, 1)]
