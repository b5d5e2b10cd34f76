"""Tables about a corpus, as tasks read them and as they pass through the driver."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa

from starmart.llm.sketch import Table, corpus_tables, id_table, look_up, may_hold
from starmart.llm.words import mix64


def test_tables_of_a_small_corpus_stay_small_on_the_driver(spark):
    docs = spark.createDataFrame([(str(n),) for n in [7, 7, 7, 8, 8, 9]], "text string").repartition(3)

    def prints(texts: pa.Array) -> np.ndarray:
        return mix64(np.array([int(x.as_py()) for x in texts], np.uint64))

    counted = corpus_tables(docs, "text", prints, [Table(2, 27), Table(3, 24, lambda counts: counts.astype(np.uint8))])
    ids = id_table(spark.createDataFrame([(5,), (70_000,), (-3,)], "id long"))
    assert [look_up(table, mix64(np.array([7, 8, 9], np.uint64))).tolist() for table in counted.value] == [[1, 1, 0], [3, 0, 0]]
    assert may_hold(ids.value, np.array([5, 6, 70_000, -3])).tolist() == [True, False, True, True]
    for sent in (counted, ids):
        with open(sent._path, "rb") as file:
            packed = file.read()
        assert len(packed) < 1 << 20 < len(pickle.dumps(pickle.loads(packed)))
