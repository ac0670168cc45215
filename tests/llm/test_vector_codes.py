"""Vector codes against a plain version that tries every entry; all vectors are made up."""

import numpy as np

from sharesync.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"  # code: a name that the operator uses too


def plain_codes(rows, dims):
    kept = [(i, np.floor(np.array(v, np.float64) * 4096).astype(int)) for i, v in rows if v is not None and len(v) and None not in v and np.isfinite(v).all()]
    kept = [(i, np.pad(v, (0, dims - len(v))).reshape(8, -1)) for i, v in kept]
    first = sorted({i: v for i, v in kept}.items())[:16]
    books = [[v[p] for _, v in first] for p in range(8)]

    def assign():
        return [[min((int(((v[p] - e) ** 2).sum()), k) for k, e in enumerate(books[p])) for p in range(8)] for _, v in kept]

    for _ in range(6):
        chosen = assign()
        for p in range(8):
            for k in range(len(first)):
                mine = [v[p] for (_, v), c in zip(kept, chosen, strict=True) if c[p][1] == k]
                if mine:
                    books[p][k] = sum(mine) // len(mine)
    return [(i, "".join(f"{k:02x}" for _, k in c), sum(d for d, _ in c)) for (i, _), c in zip(kept, assign(), strict=True)], books


def test_codes_equal_a_plain_search(spark):
    random = np.random.default_rng(5)
    for dims in (64, 40, 8):
        vectors = [(i, np.round(random.normal(size=dims) * (i % 3 + 0.1), 1).astype(np.float32).tolist()) for i in range(90)]
        vectors += [(90, vectors[3][1]), (91, vectors[3][1]), (7, vectors[7][1]), (92, [0.0] * dims)]
        odd = [(93, None), (94, [float("nan")] * dims), (95, [None] * dims), (96, [float("inf")] + [0.0] * (dims - 1))]
        rows = spark.createDataFrame([(i, v, i % 4 or None, "x") for i, v in vectors + odd], SCHEMA)
        codes, books = vector_codes.compress_vectors(rows)
        expected, expected_books = plain_codes(vectors + odd, dims)
        assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == sorted(expected)
        assert books.tolist() == np.array(expected_books).tolist()


def test_early_elimination_keeps_ties_low():
    parts = np.array([[1, 1, 1], [0, 0, 0], [-5, 2, 9]])
    entries = np.array([[2, 1, 1], [0, 1, 1], [1, 1, 1], [1, 1, 1], [-5, 2, 9]])
    entry, distance = vector_codes.nearest(parts, entries)
    assert entry.tolist() == [2, 1, 4] and distance.tolist() == [0, 2, 0]


def test_waves_keep_distances():
    for width in (1, 3, 8):
        transform = vector_codes.waves(width)
        x = np.arange(width) * 7 - 3
        assert (x @ transform @ (x @ transform)) == transform.shape[1] * (x @ x)


def test_labels_and_digest(spark, tmp_path):
    rows = [(i, [0.1 * i] * 8, None if i % 2 else 1, "x") for i in range(30)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    for odd in (0, 1):
        mine = [r for r in found if r.vec_id % 2 == odd]
        assert len(mine) == 15 and {r.label_error for r in mine} == {sum(r.error for r in mine)}
    assert len({r.codebooks_sha256 for r in found}) == 1 and len(found[0].codebooks_sha256) == 64


def test_no_vectors(spark):
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, "x")], SCHEMA))
    assert codes.collect() == [] and books.size == 0
