"""Token jobs on small made-up texts, against the tokenizers' own results and plain Python."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crossfold.llm import alignment, bpe

# made-up texts: odd white space, characters of several bytes, control strings, long runs and repeats
TEXTS = [
    None, "", " ", "  two  spaces ", "plain words in a row, and more words in a row", "\n\n a\t b\r\n", "x  y   z　 w",
    "wörld €5 \U00010348 naïve 日本語のテキスト ελληνικά Ωραίο", "é café ẛ̣", "a▁b stays apart",
    "it's we'll I'D <|endoftext|> and </s> <s> <|startoftext|>x <0x0A>", "1234567 12 3.14 !!! ??? --- ...", "\0 nul \x1c sep \x85 next",
    "a" * 3000, "ab" * 700 + " " + "é" * 900, "word " * 50 + "end ", "ΟΔΟΣ İstanbul ǅ ß ﬁ", "́ alone", "tail space \n", "word " * 50 + "end ",
]


def _documents(spark, texts=TEXTS):
    # the last columns clash with names that the jobs use inside
    rows = [(i, t, 7, "x", 3.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id int, block string, pair double").repartition(3)


def _spans(entries):
    ends = np.cumsum([len(x) for x in entries]).tolist()
    return list(zip([0, *ends], ends))


def _alignments(texts):
    """Every pair of tokens compared, for the whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/{alignment.VOCABULARY}")
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECES}")
    both = alignment.aligner(f"{folder}/{alignment.VOCABULARY}", f"{folder}/{alignment.PIECES}")
    found, times = [], Counter()
    for text in texts:
        a, b = one.encode(f" {text}", add_special_tokens=False).ids, two.encode(text or "")
        x, y = [both.a_bytes[i] for i in a], [both.b_bytes[i] for i in b]
        if not text or not b"".join(x) == b"".join(y) == f" {text}".encode():
            found.append(None)
            continue
        x, y = _spans(x), _spans(y)
        links = [(i, j) for i, (s, e) in zip(a, x) for j, (t, f) in zip(b, y) if s < f and t < e]
        cuts = sorted({e for _, e in x} & {e for _, e in y})
        groups = [
            "|".join(",".join(str(i) for i, (s, e) in zip(ids, spans) if c <= s and e <= d) for ids, spans in ((a, x), (b, y)))
            for c, d in zip([0, *cuts], cuts)
        ]
        times.update(links)
        found.append((len(a), len(b), groups, links))
    most = {}
    for (_, j), n in times.items():
        most[j] = max(most.get(j, 0), n)
    return [
        (0,) * 6 + ("",) if f is None else
        (f[0], f[1], len(f[2]), len(f[3]), sum(times[p] == most[p[1]] for p in f[3]), sum(times[p] for p in f[3]),
         hashlib.sha256(";".join(f[2]).encode()).hexdigest())
        for f in found
    ]


def test_alignment_equals_comparing_all_tokens(spark):
    got = {r[0]: tuple(r)[1:] for r in alignment.align_texts(_documents(spark)).collect()}
    assert [got[i] for i in range(len(TEXTS))] == _alignments(TEXTS)


def test_alignment_of_an_empty_table(spark):
    assert alignment.align_texts(_documents(spark).where("false")).count() == 0


def _words():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{bpe.VOCABULARY}")


def _merger():
    return bpe.merger(f"{os.environ['TOKENIZER_DIR']}/{bpe.VOCABULARY}")


def test_ids_and_decoded_texts_equal_the_tokenizers(spark):
    theirs = _words()
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in bpe.encode_and_decode(_documents(spark), entries=True).collect()}
    for i, text in enumerate(TEXTS):
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, theirs.decode(ids, skip_special_tokens=False)), text
    assert bpe.encode_and_decode(_documents(spark).where("false")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"])) | st.text("abe' AB1\n", max_size=40), max_size=30))
def test_any_text_gives_the_tokenizers_ids(texts):
    got = _merger().encode_texts(pa.array([t.encode() for t in texts], pa.binary())).to_pylist() if texts else []
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [e.ids for e in _words().encode_batch(texts, add_special_tokens=False)]


def test_long_words_in_windows_equal_whole_words():
    merger, rng = _merger(), np.random.default_rng(5)
    assert merger.window < 4096
    syllables = ["the", "ing", "an", "tion", "o", "er", "s", "aa", "in", "q"]
    words = ["".join(rng.choice(syllables, 6000)), "a" * 9001, "abc" * 4000, "".join(rng.choice(list("aehinorst"), 20000))]
    got = merger.encode(pa.array([w.encode() for w in words], pa.binary())).to_pylist()
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [_words().encode(w, add_special_tokens=False).ids for w in words]


def test_the_look_ahead_follows_chains_of_merges():
    # b c first; then a b only where no c follows: the a depends on two further bytes
    assert bpe.lookahead([("b", "c"), ("a", "b")]) == 2
    assert bpe.lookahead([("a", "b"), ("c", "d")]) == 1


def test_text_is_given_out_as_soon_as_it_is_complete():
    merger = _merger()
    ids = np.frombuffer(merger.encode_texts(pa.array(["Née  à \U00010348, it's"], pa.large_string()).cast(pa.binary()))[0].as_py(), "<u4")
    decoder = bpe.Decoder(merger)
    parts = [decoder.feed(ids[i : i + 1]) for i in range(len(ids))] + [decoder.feed(ids[:0], last=True)]
    assert "".join(parts) == "née à \U00010348 , it 's" and "�" not in parts
