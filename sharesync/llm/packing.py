"""Pack documents into training sequences of a fixed number of tokens.

Each task packs what it tokenises, in groups of many pieces: best fit gives the
first bins, then a local search moves pieces between underfull bins, swaps them
one for one, or one for two, always towards the fuller bin, until bins are empty.
What is left in underfull sequences of all tasks is packed once more together.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .language_model import text_chunks, tokenized
from .tokens import rows_of

#: Tokens that one call packs; bounds a task's memory.
GROUP_TOKENS = 4_000_000
#: Bytes of text that are tokenised at once, and pieces that leave a task at once.
TEXT_BYTES, BATCH = 1 << 21, 512
#: The share of a sequence below which its pieces are packed again with those of other tasks.
FULL = 0.98
PIECES = "doc_id long, row long, piece int, start long, length long, ids array<int>, sequence_id long, offset long, fill long"


#: Stands between words that are encoded together: a control character that makes one token.
PART = "\x01"
#: Punctuation that makes tokens of its own after a letter or digit; an apostrophe can belong to the word.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
IS_MARK = np.isin(np.arange(256), list(MARKS))
#: ASCII letters and digits.
IS_PLAIN = np.array([bytes([c]).isalnum() for c in range(256)])
#: New words that are encoded at once.
WORDS = 1000


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    """Consecutive values as lists of the given sizes."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype("i4"), values)


def _stems_and_marks(words: pa.Array) -> pa.Array:
    """Two parts of each word, one after the other: up to its last letter or digit if only punctuation follows, and that punctuation.

    Other words are whole, with an empty second part.
    """
    bounds = np.frombuffer(words.buffers()[1], "i4")[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, "i4")
    text = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: bounds[-1]]
    # Behind the last character that is no punctuation, up to each place.
    stops = np.r_[0, np.maximum.accumulate(np.where(IS_MARK[text], 0, np.arange(1, len(text) + 1, dtype="i4")))]
    stems = stops[bounds[1:]]
    stems = np.where((stems > bounds[:-1]) & IS_PLAIN[text[stems - 1]], stems, bounds[1:]) if len(text) else bounds[1:]
    cuts = np.r_[np.c_[bounds[:-1], stems].ravel(), bounds[-1]].astype("i4")
    return pa.Array.from_buffers(pa.binary(), 2 * len(words), [None, pa.py_buffer(cuts), pa.py_buffer(text)])


class WordTokenizer:
    """Encodes texts by their distinct words and remembers those.

    For vocabularies of lower-case words, where white space ends each token and is dropped.
    Words and ids are remembered in two Arrow arrays, which take a few bytes a word.
    """

    def __init__(self, path: str, remember: int = 400_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model, self.remember = Tokenizer.from_file(path), remember
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        # Words are in lower case already, so none of them may pass for a special token.
        self.model.encode_special_tokens = True
        suffix = getattr(self.model.model, "end_of_word_suffix", None)
        self.last = np.zeros(self.model.get_vocab_size(), bool)
        self.last[[i for t, i in self.model.get_vocab().items() if suffix and t.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([b""], pa.binary()), pa.array([[]], pa.list_(pa.uint32()))

    @property
    def known(self) -> list[bytes]:
        """The words that are remembered."""
        return self.words.to_pylist()

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of letters alone, and how many each has: one token ends each word, unless the vocabulary splits some."""
        ids = np.array(self.model.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.last[ids]) + 1
        return (ids[: ends[-1]], np.diff(ends, prepend=0)) if len(ends) == len(words) else self._encode_apart(words)

    def _encode_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        (found,) = self.model.encode_batch_fast([f" {PART} ".join([*words, ""])], add_special_tokens=False)
        (part,) = self.model.encode(PART, add_special_tokens=False).ids
        ids = np.array(found.ids, np.uint32)
        ends = np.flatnonzero(ids == part)
        if len(ends) == len(words):
            return ids[ids != part], np.diff(ends, prepend=-1) - 1
        # A word holds the mark itself.
        each = [np.array(e.ids, np.uint32) for e in self.model.encode_batch_fast(words, add_special_tokens=False)]
        return np.concatenate(each), np.array([len(e) for e in each])

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Where different words stand among the remembered ones, after those that are new have been encoded."""
        at = pc.index_in(parts, self.words)
        if len(self.words) + at.null_count > self.remember:
            self._forget()
            at = pc.index_in(parts, self.words)
        new = np.flatnonzero(at.is_null())
        texts = [w.decode("utf-8", "replace") for w in parts.take(pa.array(new)).to_pylist()]
        letters = np.fromiter(map(str.isalpha, texts), bool, len(texts))
        order, found = [], []
        for some, encode in ((np.flatnonzero(letters), self._encode_letters), (np.flatnonzero(~letters), self._encode_apart)):
            order.append(new[some])
            found += (encode([texts[i] for i in some[start : start + WORDS]]) for start in range(0, len(some), WORDS))
        places, order = at.fill_null(0).to_numpy().copy(), np.concatenate(order)
        if found:
            places[order] = len(self.words) + np.arange(len(order))
            ids = _lists(np.concatenate([sizes for _, sizes in found]), np.concatenate([ids for ids, _ in found]))
            self.words, self.ids = pa.concat_arrays([self.words, parts.take(pa.array(order))]), pa.concat_arrays([self.ids, ids])
        return places

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word. Punctuation that follows a letter or digit at its end is encoded by itself."""
        parts = _stems_and_marks(words).dictionary_encode()
        places = self._places(parts.dictionary)[np.asarray(parts.indices)]
        both = self.ids.take(pa.array(places))
        return pa.ListArray.from_arrays(both.offsets.take(pa.array(np.arange(0, len(both) + 1, 2))), both.values)

    def encode(self, texts: pa.Array, end: int) -> list[np.ndarray]:
        """The ids of each text, followed by ``end``; as ``Tokenizer.encode`` gives them without adding special tokens."""
        named = [pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False) for token in self.special]
        whole = np.any(named, axis=0) if named else np.zeros(len(texts), bool)
        codes, bounds, words = tokenized(pc.if_else(pa.array(whole), "", texts))
        ids = pa.concat_arrays([self._word_ids(words[:-1]), pa.array([[end]], self.ids.type)])
        lists = ids.take(pa.array(codes))
        found = np.split(np.asarray(lists.values), np.asarray(lists.offsets)[bounds[1:-1]]) if len(texts) else []
        for i in np.flatnonzero(whole):
            self.model.encode_special_tokens = False
            found[i] = np.array([*self.model.encode(texts[i].as_py(), add_special_tokens=False).ids, end], "<u4")
            self.model.encode_special_tokens = True
        return found


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process and file."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece when pieces, largest first, go where the least room is left over."""
    bins, by_room, rooms, used = np.empty(len(sizes), np.int64), [[] for _ in range(capacity + 1)], 0, 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            at, room, used = used, capacity, used + 1
        bins[i] = at
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def _dissolve(source: int, sizes: np.ndarray, bins: np.ndarray, room: np.ndarray, capacity: int) -> None:
    """Shift load from ``source`` to fuller bins; each step raises the sum of squared fills, so it ends."""
    while (own := np.flatnonzero(bins == source)).size:
        fill = capacity - room[source]
        open_ = np.flatnonzero((room[bins] > 0) & (capacity - room[bins] >= fill) & (bins != source))
        size, spare = sizes[open_], room[bins[open_]]
        best = (0, None, None)  # load shifted, pieces that leave, pieces that come
        for i in own[np.argsort(-sizes[own], kind="stable")]:
            a = sizes[i]
            if a <= best[0]:
                break
            if (fits := open_[spare >= a]).size:
                best = (a, [i], [], bins[fits[np.argmin(room[bins[fits]])]])
                continue
            gain = np.where((size < a) & (a - size <= spare), a - size, 0)  # one for one
            if gain.size and (k := int(np.argmax(gain))) is not None and gain[k] > best[0]:
                best = (gain[k], [i], [open_[k]], bins[open_[k]])
            # One for two: both of the other bin's smallest pieces come back.
            order = np.lexsort((size, bins[open_]))
            at = bins[open_[order]]
            two = np.flatnonzero((at[1:] == at[:-1]) & np.r_[True, at[1:-1] != at[:-2]]) if len(at) > 1 else np.empty(0, int)
            pair = size[order[two]] + size[order[two + 1]] if len(two) else np.empty(0, int)
            gain = np.where((pair < a) & (a - pair <= spare[order[two]]), a - pair, 0) if len(two) else pair
            if gain.size and gain[k := int(np.argmax(gain))] > best[0]:
                best = (gain[k], [i], [open_[order[two[k]]], open_[order[two[k] + 1]]], at[two[k]])
        if best[0] == 0:
            return
        shifted, leave, come, target = best
        bins[leave], bins[come] = target, source
        room[target] -= shifted
        room[source] += shifted


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece (sizes from 0 to ``capacity``), in as few bins as the search finds."""
    bins = best_fit(sizes, capacity)
    if not len(bins):
        return bins
    room = capacity - np.bincount(bins, sizes).astype(np.int64)
    least = -(-int(sizes.sum()) // capacity)
    for source in np.argsort(-room, kind="stable"):
        if np.count_nonzero(room < capacity) <= least or capacity - room[source] > room[room < capacity].sum() - room[source]:
            break  # no fewer bins can hold the load, or the rest has no room for this one
        _dissolve(int(source), sizes, bins, room, capacity)
    return bins


def _packed(pieces: list[tuple], capacity: int, first: int) -> tuple[pa.RecordBatch, int]:
    """Pieces (doc_id, row, piece, start, ids) with their sequences, which are numbered from ``first``."""
    sizes = np.array([len(p[4]) for p in pieces], np.int64)
    bins = np.unique(pack(sizes, capacity), return_inverse=True)[1] if len(pieces) else sizes
    order = np.argsort(bins, kind="stable")
    sums, starts = np.cumsum(sizes[order]) - sizes[order], np.r_[True, np.diff(bins[order]) != 0] if len(order) else []
    offsets = sums - np.maximum.accumulate(np.where(starts, sums, 0)) if len(order) else sums
    fill = np.bincount(bins, sizes).astype(np.int64) if len(order) else sizes
    rows, bins = [pieces[i] for i in order], bins[order] if len(order) else bins
    ids = _lists(sizes[order], np.concatenate([np.empty(0, "<u4"), *(r[4] for r in rows)]).view("i4"))
    columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int64()))]
    columns += [pa.array(sizes[order]), ids, pa.array(bins + first), pa.array(offsets), pa.array(fill[bins] if len(order) else sizes)]
    names = [x.split()[0] for x in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays(columns, names), first + len(fill)


def _groups(pieces, capacity: int, sequence: int):
    """Pack pieces, many at a time, into sequences numbered from ``sequence``."""
    group, tokens = [], 0
    for piece in pieces:
        group.append(piece)
        tokens += len(piece[4])
        if tokens >= GROUP_TOKENS:
            batch, sequence = _packed(group, capacity, sequence)
            group, tokens = [], 0
            yield from _slices(batch)
            del batch
            # Arrow keeps freed memory to itself, and a worker has many groups before it ends.
            pa.default_memory_pool().release_unused()
    yield from _slices(_packed(group, capacity, sequence)[0])
    group.clear()
    pa.default_memory_pool().release_unused()


def _slices(batch: pa.RecordBatch):
    return (batch.slice(start, BATCH) for start in range(0, batch.num_rows, BATCH))


def _tokenized(path: str, end: int, capacity: int):
    def run(batches):
        part = TaskContext.get().partitionId() << 32
        encode = tokenizer(path).encode
        found = ((doc_id, ids) for batch in batches for some in text_chunks(batch, TEXT_BYTES)
                 for doc_id, ids in zip(some.column("doc_id").to_pylist(), encode(some.column("text"), end), strict=True))
        pieces = ((doc_id, part + row, k, k * capacity, ids[k * capacity : (k + 1) * capacity])
                  for row, (doc_id, ids) in enumerate(found) for k in range(-(-len(ids) // capacity)))
        yield from _groups(pieces, capacity, part)

    return run


def _repacked(capacity: int):
    def run(batches):
        pieces = ((*key, np.array(ids, "<u4")) for *key, ids in rows_of(batches, "doc_id", "row", "piece", "start", "ids"))
        # Numbers of the second round lie above those of the first.
        yield from _groups(pieces, capacity, (1 << 62) + (TaskContext.get().partitionId() << 32))

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, end: int = 1, capacity: int = 4096) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack all their tokens into sequences of at most ``capacity``.

    Each document ends with the token ``end``; a null or empty text is that token
    alone. Only documents longer than a sequence are cut, into pieces of its size
    and a last, shorter one. Returns one row per piece: doc_id, row (number of the
    document's row, as ids may repeat), piece (from 0), start, length, ids,
    sequence_id, offset (place in the sequence) and fill (tokens in the sequence).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = cut_lineage(texts.mapInArrow(_tokenized(tokenizer_path, end, capacity), PIECES))
    open_ = F.col("fill") < FULL * capacity
    tokens = packed.filter(open_).agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / GROUP_TOKENS))
    again = packed.filter(open_).repartition(groups, F.xxhash64("row", "piece")).mapInArrow(_repacked(capacity), PIECES)
    return packed.filter(~open_).unionByName(cut_lineage(again))


def _with_checksums(batches):
    import zlib

    for batch in batches:
        ids = batch.column("ids")
        values, bounds = np.asarray(ids.values, "<u4"), np.asarray(ids.offsets)
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(bounds, bounds[1:], strict=False)]
        rest = [n for n in batch.schema.names if n != "ids"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(sums, pa.int64())], [*rest, "ids_crc32"])


def document_sequences(spark, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The whole documents table packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    columns = "doc_id long, piece int, start long, length long, sequence_id long, offset long"
    digest = packed.select(*(x.split()[0] for x in columns.split(", ")), "ids").mapInArrow(_with_checksums, f"{columns}, ids_crc32 long")
    return digest.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
