"""Score texts with a weighted backoff automaton of smoothed n-grams of one to three words.

Every n-gram that the training texts hold twice counts, so the model grows with the
corpus and has no room on any one machine; it is never stored whole, either. Texts
are tokenised in chunks. A chunk asks for its distinct n-grams by sorted, packed keys,
dealt by ranges of these; who holds a range adds up the uses and answers each chunk in
the order of its keys. What longer n-grams take from the uses of their histories
is added up in the same way. From the answers, a chunk makes the part of the automaton
that its texts can reach. States are histories of up to two words. Each has an arc for
every word that was seen after it and a failure arc to the next shorter history.
One traversal from left to right carries the state and adds up the weights.

The chance of a word is interpolated: what its history's counts give up by the
discount is shared out by the next shorter history, down to single words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ..session import cut_lineage
from .tokens import mixed

#: N-grams of two and three words count from this number of uses on.
LEAST = 2
#: Subtracted from the count of each longer n-gram, for shorter histories.
DISCOUNT = 0.75
#: Subtracted from the count of each word, for unknown ones.
GIVEN = 0.5
#: Bytes of text that make a chunk; a longer text is one by itself.
CHUNK = 1 << 22
#: Below this number of texts, each is scored by itself.
FEW = 16
#: A chunk's documents, the places of their tokens among its distinct words, and the hashes of those.
CHUNKS = pa.schema([("chunk", pa.int64()), ("documents", pa.binary()), ("codes", pa.binary()), ("words", pa.binary())])
#: What a chunk asks for: sorted keys within one range, and what it adds to each. Lists 0 to 2 are its n-grams by length
#: with their uses in training, 3 and 4 the histories of one and two words with the uses that kept n-grams after them hold.
REQUESTS = pa.schema([("chunk", pa.int64()), ("list", pa.int64()), ("range", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("values", pa.binary())])
#: The sums over all chunks, doubled, and odd in the one chunk that speaks for a key; total and kinds are of the keys it speaks for.
ANSWERS = pa.schema([("chunk", pa.int64()), ("list", pa.int64()), ("range", pa.int64()), ("size", pa.int64()), ("sums", pa.binary()),
                     ("total", pa.int64()), ("kinds", pa.int64())])
#: Discounted uses are added up in these parts of one, so that sums are whole numbers.
PARTS = 4


def held_out() -> Column:
    """Whether a document is kept from training: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def tokenized(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The tokens of all texts as places in an array of distinct words, where each text begins, and those words.

    Words stand between ASCII white space, A-Z in lower case; each text ends with the empty word.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = lists.flatten().cast(pa.binary())
    real = np.asarray(pc.binary_length(flat)) > 0
    bounds = np.r_[0, np.cumsum(real)][np.asarray(lists.offsets) - lists.offsets[0].as_py()]
    coded = flat.filter(pa.array(real)).dictionary_encode()
    words = pa.concat_arrays([coded.dictionary, pa.array([b""], pa.binary())])
    codes = np.insert(np.asarray(coded.indices), bounds[1:], len(words) - 1)
    return codes, bounds + np.arange(len(bounds)), words


def _grams(words: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Keys of the n-grams of one, two and three words that end at each token; 0 where the text has fewer.

    ``words`` are hashes of the tokens, ``starts`` the places where texts begin.
    """
    keys = [mixed(words)]
    for _ in range(2):
        longer = np.zeros_like(words)
        longer[1:] = np.where(keys[-1][:-1] == 0, 0, mixed(keys[-1][:-1] + words[1:]))
        longer[starts] = 0
        keys.append(longer)
    return keys


def text_chunks(batch: pa.RecordBatch, size: int = CHUNK):
    """Slices of a batch with about ``size`` bytes of text."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0), np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(ends)]
    for start, stop in zip(cuts, cuts[1:], strict=False):
        if stop > start:
            yield batch.slice(start, stop - start)


def _packed(values: np.ndarray) -> bytes:
    """Numbers of 8 bytes, compressed; bytes of the same weight stand together."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(pa.decompress(data, size * width, "zstd"), np.uint8).reshape(width, size).T).view(kind).ravel()


def _chunks(batches):
    """One row for each chunk of texts."""
    parts = (part for batch in batches for part in text_chunks(batch))
    for chunk, part in enumerate(parts, TaskContext.get().partitionId() << 32):
        codes, bounds, words = tokenized(part.column("text"))
        hashes = b"".join(map(xxhash.xxh3_64_digest, words.to_pylist()))
        about = pa.record_batch([part.column("doc_id"), part.column("held_out"), pa.array(np.diff(bounds))], ["doc_id", "held_out", "n_tokens"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, about.schema) as stream:
            stream.write_batch(about)
        yield pa.RecordBatch.from_pylist([{
            "chunk": chunk, "documents": sink.getvalue().to_pybytes(), "codes": _packed(codes.astype("<u4")), "words": hashes}], CHUNKS)


class _Chunk:
    """The tokens of some texts and their distinct n-grams, in the order of their keys."""

    def __init__(self, row: dict):
        self.number, self.documents = row["chunk"], pa.ipc.open_stream(row["documents"]).read_all()
        self.sizes = self.documents["n_tokens"].to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.codes = _unpacked(row["codes"], int(self.sizes.sum()), np.uint32).astype(np.int64)
        self.keys = _grams(np.frombuffer(row["words"], "<u8")[self.codes], self.starts)

    def distinct(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of all n-grams by their keys, and where each distinct one begins among them."""
        keys = self.keys[order]
        places = np.argsort(keys)[np.count_nonzero(keys == 0) :]
        keys = keys[places]
        return places, np.flatnonzero(np.r_[keys[:1] != 0, keys[1:] != keys[:-1]])

    def requests(self, which: int, keys: np.ndarray, values: np.ndarray, ranges: int) -> list[dict]:
        """Rows that ask for the sums of ``values`` by ``keys``, which are sorted and distinct."""
        bits = ranges.bit_length() - 1
        bounds = np.searchsorted(keys, np.arange(1, ranges, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
        bounds = [0, *bounds, len(keys)]
        return [{"chunk": self.number, "list": which, "range": k, "size": b - a, "keys": _packed(np.diff(keys[a:b], prepend=np.uint64(0))), "values": _packed(values[a:b])}
                for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a]


def _uses(orders: tuple[int, ...], ranges: int):
    """Ask for the uses of the n-grams of some lengths."""

    def run(batches):
        for row in (row for batch in batches for one in range(batch.num_rows) for row in batch.slice(one, 1).to_pylist()):
            chunk = _Chunk(row)
            learned = np.repeat(~np.asarray(chunk.documents["held_out"].to_pylist(), bool), chunk.sizes).astype(np.int64)
            for order in orders:
                places, first = chunk.distinct(order)
                uses = np.add.reduceat(learned[places], first) if len(first) else first
                yield pa.RecordBatch.from_pylist(chunk.requests(order, chunk.keys[order][places[first]], uses, ranges), REQUESTS)

    return run


def _summed(rows: pa.Table) -> pa.Table:
    """Answer all requests for one range of keys."""
    sizes = rows["size"].to_pylist()
    keys = np.concatenate([np.cumsum(_unpacked(k, n, np.uint64), dtype=np.uint64) for k, n in zip(rows["keys"].to_pylist(), sizes, strict=True)])
    values = np.concatenate([_unpacked(v, n, np.int64) for v, n in zip(rows["values"].to_pylist(), sizes, strict=True)])
    order = np.argsort(keys, kind="stable")
    begins = np.r_[True, np.diff(keys[order]) != 0]
    key, values = np.cumsum(begins) - 1, values[order]
    sums = np.add.reduceat(values, np.flatnonzero(begins))
    used = np.flatnonzero(values)
    speaks = np.zeros(len(keys), np.int64)
    speaks[order[used[np.r_[True, np.diff(key[used]) != 0][: len(used)]]]] = 1
    answers = np.empty(len(keys), np.int64)
    answers[order] = sums[key]
    bounds = np.r_[0, np.cumsum(sizes)]
    parts = [slice(a, b) for a, b in zip(bounds, bounds[1:], strict=False)]
    columns = [pa.array([_packed(2 * answers[p] + speaks[p]) for p in parts], pa.binary()), pa.array([int(answers[p] @ speaks[p]) for p in parts]),
               pa.array([int(speaks[p].sum()) for p in parts])]
    return pa.Table.from_arrays([*(rows[c] for c in ANSWERS.names[:4]), *columns], schema=ANSWERS)


def _answers(rows: pa.Table, which: int) -> tuple[np.ndarray, np.ndarray]:
    """The sums that a chunk asked for in one list, and for which keys it speaks."""
    found = rows.filter(pc.equal(rows["list"], which)).sort_by("range").select(["sums", "size"]).to_pylist()
    both = np.concatenate([np.empty(0, np.int64), *(_unpacked(r["sums"], r["size"], np.int64) for r in found)])
    return both >> 1, both & 1 == 1


def _kept(n: np.ndarray, order: int) -> np.ndarray:
    """Which n-grams the model holds: all words of the training texts, and longer ones with enough uses."""
    return n >= (LEAST if order else 1)


def _own(rows: pa.Table) -> _Chunk:
    return _Chunk(rows.filter(pc.is_valid(rows["documents"])).select(CHUNKS.names).to_pylist()[0])


def _after(ranges: int):
    """Ask how many uses of each history the kept n-grams after it hold; each n-gram is counted by the chunk that speaks for it."""

    def run(rows: pa.Table) -> pa.Table:
        chunk, out = _own(rows), []
        places, first = chunk.distinct(0)
        n, _ = _answers(rows, 0)
        for order in (1, 2):
            history = np.empty(len(chunk.codes), np.int64)
            history[places] = np.repeat(np.arange(len(first)), np.diff(first, append=len(places)))
            keys, kept, size = chunk.keys[order - 1][places[first]], _kept(n, order - 1), len(first)
            places, first = chunk.distinct(order)
            n, speaks = _answers(rows, order)
            own = speaks & _kept(n, order)
            held = np.bincount(history[places[first[own]] - 1], PARTS * (n[own] - DISCOUNT), size).astype(np.int64)
            out += chunk.requests(order + 2, keys[kept], held[kept], ranges)
        return pa.Table.from_pylist(out, REQUESTS)

    return run


class BackoffAutomaton:
    """The states and arcs that some texts can reach.

    ``codes`` are their tokens and ``at`` the kept n-gram of one, two and three words that ends at each token, or
    ``len(after)`` if none does. ``chance`` holds the probability of the token by each of them, ``after`` the share of an
    n-gram's uses that kept ones after it hold. State 0 is the empty history; n-gram i is state i + 1.
    """

    def __init__(self, codes: np.ndarray, at: list[np.ndarray], chance: list[np.ndarray], after: np.ndarray):
        none, width = len(after), int(codes.max(initial=0)) + 1
        self.failing = np.r_[0.0, np.log10(1 - after)]
        self.shorter, weights, targets, passed = np.zeros(none + 1, np.int64), [], [], 0
        pairs = np.flatnonzero(at[1] < none)
        self.shorter[at[1][pairs] + 1] = at[0][pairs] + 1
        self.length = (np.arange(none + 1) > 0) + (self.shorter > 0).astype(np.int64)
        # The arc for each token from the history of no, one and two words before it; -1 if there is none.
        self.arcs = np.full((3, len(codes)), -1)
        for order in range(3):
            # Words that training texts don't hold have an arc, too: from the empty history back to it.
            seen = np.flatnonzero(at[order] < none) if order else np.arange(len(codes))
            source = at[order - 1][seen - 1] + 1 if order else np.zeros(len(seen), np.int64)
            _, first, arc = np.unique(source * width + codes[seen], return_index=True, return_inverse=True)
            self.arcs[order, seen] = passed + arc
            passed += len(first)
            end = at[min(order, 1)][seen[first]]
            weights.append(np.log10(chance[order][seen[first]]))
            targets.append(np.where(end < none, end + 1, 0))
        self.weights, self.targets = np.concatenate(weights), np.concatenate(targets)

    def traverse(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The log10 probability of each text. All texts move on by one token at a time, until few are left."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        state, total, step = np.zeros(len(sizes), np.int64), np.zeros(len(sizes)), 0
        while (left := np.searchsorted(-sizes, -step)) >= FEW:
            token, at = starts[:left] + step, np.arange(left)
            while len(at):
                now = state[at]
                arc = self.arcs[self.length[now], token[at]]
                found = arc >= 0
                good, arc, lost = at[found], arc[found], now[~found]
                total[good] += self.weights[arc]
                state[good] = self.targets[arc]
                at = at[~found]
                total[at] += self.failing[lost]
                state[at] = self.shorter[lost]
            step += 1
        for i in range(left):
            total[i] = self._finish(starts[i] + step, starts[i] + sizes[i], int(state[i]), float(total[i]))
        out = np.empty(len(total))
        out[order] = total
        return out

    def _finish(self, start: int, stop: int, state: int, total: float) -> float:
        """Go on with one text."""
        weights, targets, failing, shorter, length = self.weights.item, self.targets.item, self.failing.item, self.shorter.item, self.length.item
        for begin in range(start, stop, 100_000):
            for arcs in zip(*self.arcs[:, begin : min(stop, begin + 100_000)].tolist(), strict=True):
                while (arc := arcs[length(state)]) < 0:
                    total += failing(state)
                    state = shorter(state)
                total += weights(arc)
                state = targets(arc)
        return total


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"`{f.name}` {'long' if f.type == pa.int64() else 'binary'}" for f in schema)


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the ``docs`` (doc_id, text, held_out) that are not held out, and score all of them.

    Tokens are the words between white space, A-Z in lower case, and the end of the
    text; a null text is empty. All words that no training text holds are one event,
    "unknown". Returns one row per row of ``docs``: doc_id, held_out, n_tokens, n_known
    (tokens that training texts hold), train_tokens, base_score (of a smoothed unigram
    model) and score (log10 of the text's probability).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", F.col("text").cast("string").alias("text"))
    chunks = cut_lineage(texts.mapInArrow(_chunks, _ddl(CHUNKS)))
    # As many ranges as chunks, so that both are of about one size.
    ranges = 1 << max(0, chunks.count().bit_length() - 1)

    def answered(requests: DataFrame) -> DataFrame:
        return cut_lineage(requests.groupBy("list", "range").applyInArrow(_summed, _ddl(ANSWERS)))

    def with_chunks(answers: DataFrame) -> GroupedData:
        return chunks.unionByName(answers.select("chunk", "list", "range", "size", "sums"), allowMissingColumns=True).groupBy("chunk")

    # One after the other, so that the keys of all n-grams never lie on disk together.
    uses = [answered(chunks.mapInArrow(_uses(orders, ranges), _ddl(REQUESTS))) for orders in ((0, 1), (2,))]
    total, kinds = uses[0].filter("list = 0").agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    uses = uses[0].unionByName(uses[1])
    after = answered(with_chunks(uses).applyInArrow(_after(ranges), _ddl(REQUESTS)))
    below = total + 0.5 * (kinds + 1)
    # Every known word gives up a little; together that is the chance of an unknown one.
    unknown = GIVEN * kinds / total if total else 1.0

    def scored(rows: pa.Table) -> pa.Table:
        chunk = _own(rows)
        out, sizes, starts, codes = chunk.documents, chunk.sizes, chunk.starts, chunk.codes
        found = [_answers(rows, order)[0] for order in range(3)]
        kept = [_kept(n, order) for order, n in enumerate(found)]
        # One more entry stands for all n-grams that the model doesn't hold.
        none = sum(map(np.count_nonzero, kept))
        n = np.concatenate([*(n[k] for n, k in zip(found, kept, strict=True)), [0]])
        after = np.zeros(none + 1)
        held = np.concatenate([_answers(rows, which)[0] for which in (3, 4)]) / PARTS
        after[: len(held)] = held / n[: len(held)]
        at, passed = [], 0
        for order, good in enumerate(kept):
            places, first = chunk.distinct(order)
            index = np.where(good, passed + np.cumsum(good) - 1, none)
            at.append(np.full(len(codes), none))
            at[-1][places] = np.repeat(index, np.diff(first, append=len(places)))
            passed += np.count_nonzero(good)
        count = n[at[0]]
        chances = [np.where(count > 0, (count - GIVEN) / max(total, 1), unknown)]
        for shorter, longer in zip(at, at[1:], strict=False):
            history = np.r_[none, shorter[:-1]]
            history[starts] = none
            chances.append(np.maximum(n[longer] - DISCOUNT, 0) / np.maximum(n[history], 1) + (1 - after[history]) * chances[-1])
        automaton = BackoffAutomaton(codes, at, chances, after[:-1])
        columns = {
            "n_known": np.add.reduceat(count > 0, starts, dtype=np.int64), "train_tokens": np.full(len(sizes), total),
            "base_score": np.add.reduceat(np.log10((count + 0.5) / below), starts), "score": automaton.traverse(starts, sizes)}
        for name, values in columns.items():
            out = out.append_column(name, pa.array(values))
        return out

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return with_chunks(uses.unionByName(after)).applyInArrow(scored, schema)


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Language-model scores of the whole documents table; a fifth is held out from training."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out()))
