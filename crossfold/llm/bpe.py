"""Token ids by byte-pair merges, found from left to right with a bounded look ahead, and back to text.

A token is given out as soon as nothing that may follow can change it. How far ahead that depends on
the text is worked out from the merge list, so a word of any length takes a window of fixed size."""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfold.llm.stretches import contents, from_offsets, stretch_blocks
from crossfold.llm.tokens import byte_letters

VOCABULARY = "word_bpe_49k.json"
#: How a text in lower case is split into words; what is between them is white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
_NONE = np.iinfo(np.int32).max


def lookahead(merges: list[tuple[str, str]], suffix: str = "") -> int:
    """How many bytes after a token can matter to it, for merges in the order of their rank.

    Take two texts that are equal up to some place. Their tokens differ there at first. A merge (u, v)
    can move the first difference to the left only if v starts at it in one of the texts, and then by
    the length of u. As u was the token before it, a later merge can do the same only if its own second
    part starts with u. So the answer is the longest such chain of merges, in lengths of their first parts."""
    reach: dict[str, int] = {}
    longest = 0
    for first, second in merges:
        length = len(first.removesuffix(suffix))
        far = length + max(reach.get(second[:n], 0) for n in range(1, len(second) + 1))
        reach[first] = max(far, reach.get(first, 0))
        longest = max(longest, far)
    return longest


class Merger:
    """The merges of a vocabulary file whose words end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        suffix, vocabulary = model["end_of_word_suffix"] or "", model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        letters = byte_letters()
        self.single = np.zeros((2, 256), np.int64)  # the ids of a byte inside a word and at its end
        for letter, byte in letters.items():
            self.single[:, byte] = vocabulary[letter], vocabulary[letter + suffix]
        known = {w for w in vocabulary if len(w.removesuffix(suffix)) == 1}
        for a, b in merges:
            if a not in known or b not in known or a + b in known:
                raise ValueError("a merge needs later ones, or makes a token that is there already")
            known.add(a + b)
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.lookahead = lookahead(merges, suffix)
        lengths = {i: len(w.removesuffix(suffix)) for w, i in vocabulary.items()}
        self.lengths = np.array([lengths.get(i, 0) for i in range(max(lengths) + 1)])
        self.window = 2 * self.lookahead + int(self.lengths.max())
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.made = np.array([vocabulary[a + b] for a, b in merges])
        names = {i: w for w, i in (vocabulary | self.special).items()}
        entries = [names[i] for i in range(len(names))]
        ends = set(self.special) if suffix else set()
        self.entries = pa.array([w.encode() + b" " for w in entries], pa.binary())
        self.readable = pa.array(
            [w.encode() + b" " if w in ends else bytes(letters[c] for c in w.removesuffix(suffix)) + b" " * (suffix != "" and w.endswith(suffix))
             for w in entries], pa.binary(),
        )

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of ids, or ``_NONE``."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def _merged(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ids``, with their ``word`` in ascending order, after all merges within words. All words take
        a step at a time: the merge of lowest rank, wherever they have it."""
        done = []
        rank = np.append(np.where(word[1:] == word[:-1], self._rank(ids[:-1], ids[1:]), _NONE), np.int32(_NONE))
        while len(ids):
            opens = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(opens, append=len(ids))
            least = np.minimum.reduceat(rank, opens)
            live = np.repeat(least < _NONE, sizes)
            if not live.all():
                done.append((ids[~live], word[~live]))
                least = np.repeat(least, sizes)[live]
                ids, word, rank = ids[live], word[live], rank[live]
            else:
                least = np.repeat(least, sizes)
            at = np.flatnonzero(rank == least)
            if not len(at):
                break
            # In a run like a a a, the pairs overlap: every second one is merged, from the left.
            runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
            ids[at] = self.made[rank[at]]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, word, rank = ids[kept], word[kept], rank[kept]
            at -= np.arange(len(at))
            for place in (at, at[at > 0] - 1):
                after = np.minimum(place + 1, len(ids) - 1)
                rank[place] = np.where((word[after] == word[place]) & (after > place), self._rank(ids[place], ids[after]), _NONE)
        ids, word = (np.concatenate([x[i] for x in done] or [np.zeros(0, np.int64)]) for i in (0, 1))
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def encode(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """The ids of each word, as little-endian 32-bit integers."""
        data, at = contents(words)
        start, ends = at[:-1].astype(np.int64), at[1:].astype(np.int64)
        found = []
        active = np.flatnonzero(ends > start)
        while len(active):
            size = np.minimum(ends[active] - start[active], self.window)
            word = np.repeat(active, size)
            place = np.arange(len(word)) + np.repeat(start[active] - (np.cumsum(size) - size), size)
            ids, word = self._merged(self.single[(place == ends[word] - 1).astype(np.int64), data[place]], word)
            # Near the end of a window that isn't the word's own, tokens may still change.
            opens = np.searchsorted(word, active)
            read = np.cumsum(self.lengths[ids])
            inside = read - np.repeat((read - self.lengths[ids])[opens], np.diff(opens, append=len(ids)))
            open_words = start[active] + size < ends[active]
            sure = inside <= np.repeat(np.where(open_words, size - self.lookahead, size), np.diff(opens, append=len(ids)))
            found.append((ids[sure], word[sure]))
            start[active] += np.add.reduceat(self.lengths[ids] * sure, opens)
            active = active[open_words]
        ids, word = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        order = np.argsort(word, kind="stable")
        return from_offsets(ids[order].astype("<u4"), 4 * np.searchsorted(word[order], np.arange(len(words) + 1)))

    def encode_texts(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """The ids of each text: in canonical composition and lower case, word by word. Strings of special
        tokens give their ids."""
        data, at = contents(texts)
        held = from_offsets(data.tobytes().translate(bytes.maketrans(b"\n\r", b"  ")), at)
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(held)], held), b"\n")[0].as_py().decode()
        for i, name in enumerate(self.special):
            text = text.replace(name, f"\r{i}\r")
        # A capital sigma has one lower-case form here, also at the end of a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        coded = pa.array(regex.findall(rf"\r\d+\r|\n|{WORDS}", text), pa.string()).cast(pa.binary()).dictionary_encode()
        which, words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        other = {b"\n": b""} | {f"\r{i}\r".encode(): x.to_bytes(4, "little") for i, x in enumerate(self.special.values())}
        ids = self.encode(pa.array([b"" if w in other else w for w in words], pa.binary()))
        places = np.arange(len(words))
        for i, value in enumerate(other):
            places[[k for k, w in enumerate(words) if w == value]] = len(words) + i
        ids = pa.concat_arrays([ids, pa.array(other.values(), pa.binary())]).take(pa.array(places[which], pa.int64()))
        data, at = contents(ids)
        return from_offsets(data, np.concatenate([[0], at[np.flatnonzero(places[which] == len(words))], at[-1:]]))


class Decoder:
    """Text of ids that come in runs. What is given out never changes: bytes wait until their character
    is complete, and a space until something follows it.

    By default the text is that of the words, with a space between them. With ``entries`` it is the
    vocabulary's own entries with a space between them, as the file's tokenizer decodes."""

    def __init__(self, merger: Merger, entries: bool = False):
        self._pieces = merger.entries if entries else merger.readable
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._space = b""

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        data = self._space + contents(self._pieces.take(pa.array(ids)))[0].tobytes()
        self._space = b" " if data.endswith(b" ") else b""
        return self._characters.decode(data.removesuffix(b" "), last)


@lru_cache(1)
def merger(path: str) -> Merger:
    """Loaded once per process."""
    return Merger(path)


def encode_and_decode(
    documents: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None, entries: bool = False
) -> DataFrame:
    """``key``, the token ids of each whole text as little-endian 32-bit integers, ``ids``, and the text that
    they stand for, ``decoded`` (see ``Decoder`` for ``entries``). A null or empty text has no ids and an
    empty decoded text.

    ``folder`` has the vocabulary file and defaults to the environment variable TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding = merger(path)
        for batch in batches:
            held: list[bytes] = []
            decoded: list[str] = []
            decoder = Decoder(coding, entries)
            for block in stretch_blocks(batch.column(1), 1 << 22):
                rows, texts, codes = [], [], []
                data, at = contents(coding.encode_texts(block.different).take(pa.array(block.which)))
                for row, last, a, b in zip(block.rows, block.last, at[block.at[:-1]].tolist(), at[block.at[1:]].tolist()):
                    held.append(data[a:b].tobytes())
                    decoded.append(decoder.feed(data[a:b].view("<u4"), last))
                    if last:
                        rows.append(row)
                        codes.append(b"".join(held))
                        texts.append("".join(decoded))
                        held, decoded, decoder = [], [], Decoder(coding, entries)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(codes, pa.binary()), pa.array(texts, pa.string())],
                    ["id", "ids", "decoded"],
                )

    rows = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "id bigint, ids binary, decoded string").withColumnRenamed("id", key)
