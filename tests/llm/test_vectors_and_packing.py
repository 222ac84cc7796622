"""Vector operators, packing and the pipeline against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from fleetstream.llm import embeddings, neighbours, packing


def _vectors(spark, seed=1):
    """Random vectors, tight clusters around some of them, copies and unusable rows."""
    pick = np.random.default_rng(seed)
    rows = pick.standard_normal((500, 16))
    rows[100:160] = rows[0] + 0.05 * pick.standard_normal((60, 16))
    rows[200:210] = rows[1]
    table = [(k, v.tolist(), k % 3 if k < 400 else None) for k, v in enumerate(rows)]
    table += [(500, None, 1), (501, [0.0] * 16, 1), (502, [math.nan] * 16, 1), (503, [None] * 16, 1),
              (504, [math.inf] + [1.0] * 15, 1), (505, [1.0, 2.0], 1), (506, [], 1)]
    return table, spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")


def _matrix(table):
    good = {k: v for k, v, _ in table
            if v and len(v) == 16 and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    return np.array(list(good)), np.array(list(good.values()))


def test_linked_vectors_equal_all_pairs(spark):
    table, df = _vectors(spark)
    ids, rows = _matrix(table)
    labels = np.array([-1 - k if table[k][2] is None else table[k][2] for k in ids])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    least = ids.copy()
    for _ in range(20):
        least = np.minimum(least, np.where(linked, least, 10 ** 9).min(axis=1))
    got = {r.vec_id: r for r in embeddings.near_duplicates(df).collect()}
    assert len(got) == len(table)
    for k, count, component in zip(ids.tolist(), linked.sum(axis=1), least):
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (count, component, component == k)
    assert all(got[k].n_links == 0 and got[k].kept for k in range(500, 507))
    assert embeddings.near_duplicates(df.limit(0)).count() == 0


def test_groups_of_copies_are_linked_to_each_other(spark):
    one, other = [1.0, 0.0, 0.0], [0.95, math.sqrt(1 - 0.95 ** 2), 0.0]
    df = spark.createDataFrame([(k, one if k < 7 else other, 1) for k in range(14)],
                               "vec_id long, embedding array<double>, label int")
    got = embeddings.near_duplicates(df).collect()
    assert [(r.n_links, r.component_id) for r in got] == [(13, 0)] * 14
    assert sum(r.kept for r in got) == 1


def test_rare_pairs_in_a_large_label_are_found(spark):
    pick = np.random.default_rng(5)
    rows = pick.standard_normal((6_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = rows[300:600] - (rows[300:600] * rows[:300]).sum(axis=1, keepdims=True) * rows[:300]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    rows[300:600] = 0.94 * rows[:300] + math.sqrt(1 - 0.94 ** 2) * aside
    df = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(rows)],
                               "vec_id long, embedding array<double>, label int")
    linked = embeddings.near_duplicates(df).where("n_links > 0").collect()
    assert all(r.n_links == 1 and r.component_id == r.vec_id % 300 for r in linked)
    assert len(linked) >= 0.99 * 600


def test_copies_tie_by_id_and_lengths_do_not_meet(spark):
    pick = np.random.default_rng(9)
    vectors = [v.tolist() for v in pick.standard_normal((40, 16))] * 10 + [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, F.col("vec_id").isin(0, 400), k=5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == [40, 80, 120, 160, 200, 402, 401]


def test_nearest_neighbours_equal_all_pairs(spark):
    table, df = _vectors(spark)
    ids, rows = _matrix(table)
    got = neighbours.nearest(df, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect()
    found = 0
    for q in ids[ids % 10 == 0]:
        scores = (rows * rows[q]).sum(axis=1)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:7]
        own = [r for r in got if r.query_id == q]
        assert [r.rank for r in own] == list(range(1, 8))
        found += len({r.vec_id for r in own} & set(ids[order].tolist()))
        assert all(math.isclose(r.score, scores[r.vec_id], rel_tol=1e-12) for r in own)
    assert found >= 0.99 * 7 * 50
    few = neighbours.nearest(df.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_each_document_goes_into_the_tightest_bin_without_a_conflict():
    pick = np.random.default_rng(8)
    for seed in range(20):
        documents = [(int(pick.integers(0, 60 if seed % 2 else 101)),
                      [None, "a", "a", "b", "c"][pick.integers(5)],
                      int(pick.integers(40)) if pick.random() < 0.7 else None) for _ in range(400)]
        most, bins = packing.source_limits(documents, 100), []
        for (size, source, cluster), (bin_, offset) in zip(documents, packing.pack_shard(documents, 100)):
            if not size:
                assert bin_ is None and offset is None
                continue
            rooms = [100 - sum(s for s, _, _ in held) for held in bins]
            fits = [room for room, held in zip(rooms, bins)
                    if room >= size and (cluster is None or cluster not in [c for _, _, c in held])
                    and (source is None or [s for _, s, _ in held].count(source) < most[source])]
            if bin_ == len(bins):
                assert not fits
                bins.append([])
                rooms.append(100)
            else:
                assert rooms[bin_] == min(fits)
            assert offset == 100 - rooms[bin_]
            bins[bin_].append((size, source, cluster))
    assert packing.pack_shard([], 100) == []


def test_packing_an_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, size long, source string")
    assert packing.pack(df, F.col("size"), F.col("source"), F.col("doc_id")).count() == 0


def test_packed_documents_fit_and_do_not_conflict(spark):
    pick = np.random.default_rng(3)
    rows = [(k, int(pick.integers(0, 400)), f"s{k % 40}" if k % 3 else "hot", int(k % 50 if k < 200 else k))
            for k in range(900)] + [(900, None, None, None), (901, 2_500, "s1", None)]
    df = spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long")
    for documents in (packing.SHARD_DOCUMENTS, 300):
        got = packing.pack(df, F.col("size"), F.col("source"), F.col("cluster"), capacity=1_000,
                           shard_documents=documents).collect()
        bins, sizes = {}, {}
        for r in got:
            sizes[r.doc_id] = sizes.get(r.doc_id, 0) + r.piece_size
            if r.bin_id is not None:
                bins.setdefault(r.bin_id, []).append(r)
        assert sizes == {k: size or 0 for k, size, _, _ in rows}
        for held in bins.values():
            held.sort(key=lambda r: r.bin_offset)
            ends = [r.bin_offset + r.piece_size for r in held]
            assert [r.bin_offset for r in held] == [0, *ends[:-1]] and ends[-1] <= 1_000
            for column in (2, 3):
                values = [rows[r.doc_id][column] for r in held]
                values = [v for v in values if v not in (None, "hot")]
                assert len(values) == len(set(values))
        total = sum(sizes.values())
        assert len(bins) <= 1.15 * total / 1_000 + 3
