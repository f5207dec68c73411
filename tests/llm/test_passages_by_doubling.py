"""Repeated passages are those that plain prefix doubling finds, in which every
byte of every text is a position that Spark ranks.

Positions start with the rank of the 25 bytes there.  Ranks of neighbours at an
offset of 25, 50 and 100 make pairs, whose ranks stand for strings of twice the
length.  Positions of a unique rank go before each step.
"""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pagepulse.llm.repeated_passages import LENGTH, without_repeats
from pagepulse.llm.shared import stored

FIRST = 25


def repeated(ranked):
    ranked = stored(ranked)
    again = ranked.groupBy("rank").count().where("count > 1").select("rank")
    return ranked.join(again, "rank")


def repeated_starts(texts):
    """id and place of every repeated passage; ``texts`` has id and text."""
    def positions(batches):
        """The rank of the first bytes at each position: a hash of them."""
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                raw = np.frombuffer(text.encode("utf-8"), np.uint8).astype(np.uint64)
                rank = np.zeros(max(0, len(raw) - FIRST + 1), np.uint64)
                for k in range(FIRST if len(rank) else 0):
                    rank = (rank + raw[k:k + len(rank)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
                    rank ^= rank >> np.uint64(29)
                yield pd.DataFrame({"id": key, "at": np.arange(len(rank)), "rank": rank.view(np.int64)})

    ranked = repeated(texts.where("text is not null").mapInPandas(positions, "id long, at long, rank long"))
    length = FIRST
    while length < LENGTH:
        second = ranked.select("id", (F.col("at") - length).alias("at"), F.col("rank").alias("next"))
        ranked = repeated(ranked.join(second, ["id", "at"]).select("id", "at", F.xxhash64("rank", "next").alias("rank")))
        length *= 2
    assert length == LENGTH
    return ranked.select("id", "at")


def test_bytes_removed_are_those_of_plain_doubling(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    removed = {}
    for key, at in repeated_starts(docs.selectExpr("doc_id AS id", "text")).collect():
        removed.setdefault(key, set()).update(range(at, at + LENGTH))
    found = {r.doc_id: r.n_removed for r in without_repeats(docs).collect() if r.n_removed}
    assert found and found == {key: len(places) for key, places in removed.items()}
