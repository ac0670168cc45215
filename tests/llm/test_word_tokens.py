"""Ids of words that are encoded apart from their text. All words are made up."""

import os
import tracemalloc

import pyarrow as pa

from sharesync.llm.packing import WordTokenizer

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", "/root/testdata"), "word_bpe_49k.json")
TEXTS = [
    "Heron heron. heron$$$ heron### heron?!", "éan élan, straße*** ŒUVRE οδός ΟΔΟΣ naïve.", "it's they're 12.5% x_y a--b 'tis rock'n'", "$$$ ... '. é. 9, a'. —. a—.",
    "क़लम हिन्दी。 漢字, カタカナ! été ́a ǅ ﬁn İi.", "<|endoftext|> heron<|endoftext|>", "a\x01b \x01 c", "", None, "  a b.  ",
]


def test_ids_equal_those_of_whole_texts():
    words = WordTokenizer(PATH)
    got = [ids.tolist() for ids in words.encode(pa.array(TEXTS), 1)]
    words.model.encode_special_tokens = False
    assert got == [[*words.model.encode(t or "", add_special_tokens=False).ids, 1] for t in TEXTS]


def test_a_word_is_encoded_once_whatever_follows_it():
    words = WordTokenizer(PATH)
    words.encode(pa.array(TEXTS[:1]), 1)
    assert set(words.known) == {b"", b"heron", b".", b"$$$", b"###", b"?!"}


def test_remembered_words_take_little_memory():
    words = WordTokenizer(PATH)
    texts = pa.array([" ".join(f"{a}{b}{c}{d}" for b in "aeiou" for c in "bdfgklmnprst" for d in ("an", "el", "im", "or", "us")) for a in map(chr, range(97, 123))])
    words.encode(texts[:1], 1)
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    words.encode(texts, 1)
    taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert len(words.known) == 26 * 300 + 1
    assert taken < 60 * 26 * 300
