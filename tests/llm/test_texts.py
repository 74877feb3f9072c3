"""Text jobs on small made-up documents, against plain Python."""

import os
import re
import struct
import subprocess
import sys
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crossfold.llm import fingerprints, language_id, line_dedup, mixing, ngram_join, packing, sharding
from crossfold.llm.components import stars
from crossfold.llm.tokens import encoder, vocabulary_path
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, first string, size string"


def _words(seed, n):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n)]


def _documents(spark, texts, sources=None):
    # made-up texts; the last columns clash with names that the jobs use inside
    rows = [(i, t, "en", (sources or [None])[i % len(sources or [None])], "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _families():
    """Edited copies of a few texts, exact copies, and rows with little or no text."""
    rng, texts = np.random.default_rng(3), [None, "", " \n", "one", "ONE", "a b c d", "Éa b c d e f g h", "éa b c d e f g h"]
    shared = _words(99, 60)
    for family in range(6):
        base = _words(family, 40 + 30 * family)
        for _ in range(14):
            copy = list(base)
            for at in rng.integers(0, len(base), rng.integers(0, 5)):
                copy[at] = f"edit{rng.integers(10**6)}"
            texts.append(" ".join(copy))
        texts += [" ".join(base)] * 3 + [" ".join(shared + _words(50 + family, 80))]
    return texts


def test_join_links_what_all_pairs_link(spark):
    texts = _families()
    sets, least = [_shingles(t) for t in texts], list(range(len(texts)))
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_texts(_documents(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in range(len(texts))}


def test_join_decides_large_sets_at_the_limit(spark):
    """1500 of 2000 different shingles in common is exactly three quarters."""
    words = _words(21, 2100)
    at, below = " ".join(words[:1754]), " ".join(words[251:2004])
    sets = _shingles(at), _shingles(below)
    assert (len(sets[0] & sets[1]), len(sets[0] | sets[1])) == (1499, 2000)
    inside = " ".join(words[250:2004])
    assert 100 * len(_shingles(inside) & sets[0]) == 75 * len(_shingles(inside) | sets[0])
    for other, component in ((below, 1), (inside, 0)):
        got = {r.doc_id: r.component_id for r in ngram_join.link_texts(_documents(spark, [at, other])).collect()}
        assert got == {0: 0, 1: component}


def test_bitmaps_rule_out_no_sets_that_link(spark):
    rng, rows = np.random.default_rng(5), []
    for size in (1, 3, 40, 63, 64, 65, 128, 129, 700, 5000):
        for share in (0.3, 0.74, 0.75, 0.8, 1.0):
            for other in {size, -(-size * 3 // 4)}:
                # as many common elements as a similarity of ``share`` takes
                common = min(size, other, int(np.ceil(share * (size + other) / (1 + share))))
                values = rng.integers(0, 1 << 63, size + other - common, np.uint64)
                x, y = values[:size], values[size - common :]
                rows.append((size, ngram_join.parities(x).tolist(), ngram_join.parities(y).tolist(), len(x) + len(y),
                             100 * common >= 75 * len(values)))
    pairs = spark.createDataFrame(rows, "size int, x array<bigint>, y array<bigint>, sizes int, links boolean")
    got = pairs.withColumn("may", ngram_join.may_link(F.col("x"), F.col("y"), F.col("sizes"))).collect()
    assert all(r.may for r in got if r.links) and sum(r.links for r in got) > 20
    assert sum(not r.may for r in got) >= 10  # and most of those with little in common are


def test_tiles_give_every_pair_that_links_between_components():
    rng, sets = np.random.default_rng(6), []
    for size in (5, 60, 64, 90, 300):
        base = rng.integers(0, 1 << 63, size, np.uint64)
        for changed in rng.integers(0, 1 + size // 4, 12):
            sets.append(np.append(base[changed:], rng.integers(0, 1 << 63, rng.integers(0, changed + 1), np.uint64)))
    n = len(sets)
    tile, component = rng.integers(0, 2, n), rng.integers(0, n // 2, n)
    rows = pa.table({"low": np.zeros(n, int), "high": np.ones(n, int), "tile": tile, "id": np.arange(n), "component": component,
                     "size": [len(x) for x in sets], "bits": pa.array([ngram_join.parities(x) for x in sets], pa.list_(pa.int64()))})
    got = {tuple(p.values()) for p in ngram_join.near_pairs(rows).to_pylist()}
    apart = {(b, a) for a, b in combinations(range(n), 2) if tile[a] != tile[b] and component[a] != component[b]}
    links = {(a, b) for a, b in apart if 4 * len(np.intersect1d(sets[a], sets[b])) >= 3 * len(np.union1d(sets[a], sets[b]))}
    assert links and links <= got <= apart and len(got) < len(apart) / 2


def test_join_finds_links_in_long_lists(spark, monkeypatch):
    """Copies of one text with more and more changed words: most lists are long and hold several groups."""
    monkeypatch.setattr("crossfold.llm.candidates.TILE", 4)
    base, texts = _words(31, 120), []
    for i in range(60):
        own = _words(100 + i // 3, 120)
        texts.append(" ".join([*base[: 118 - i], *own[: i + i % 3]]))
    sets, least = [_shingles(t) for t in texts], list(range(len(texts)))
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: r.component_id for r in ngram_join.link_texts(_documents(spark, texts)).collect()}
    assert got == dict(enumerate(least))


def test_join_of_an_empty_table(spark):
    assert ngram_join.link_texts(_documents(spark, ["x"]).where("false")).count() == 0


def test_small_sets_are_worth_pairs_only_where_lists_are_long():
    sizes = {n: 100 for n in range(1, 60)}
    assert ngram_join.light_limit(sizes, 1.0) <= ngram_join.light_limit(sizes, 1000.0)


def test_repeated_lines_go_once(spark):
    notice = "This notice stands under every page of the made-up site, year 2001."
    texts = [f"first text of its own here\n{notice}\nshort", f"{notice}\nshort\nanother text of its own",
             notice.replace("2001", "2002"), None, "", f"{notice}\n{notice}"]
    rows = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(_documents(spark, texts)).collect()}
    assert rows == {0: (texts[0], 0), 1: ("short\nanother text of its own", 1), 2: ("", 1), 3: (None, 0), 4: ("", 0), 5: ("", 2)}


def test_short_lines_repeat_only_if_they_are_equal(spark):
    texts = ["Ten chars.\n}\none of a kind", "x\nTen chars.\n}\nten chars.", "   }   \n   }   "]
    rows = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(_documents(spark, texts)).collect()}
    assert rows == {0: (texts[0], 0), 1: ("x\n}\nten chars.", 1), 2: (texts[2], 0)}


def test_long_lines_are_compared_in_small_parts(monkeypatch):
    lines = [" ".join(_words(i // 2, 40) + [str(i)]).encode() for i in range(60)]
    left, right = np.arange(0, 60, 2), np.arange(1, 60, 2)
    whole = set(zip(*(x.tolist() for x in line_dedup.alike_lines(lines, left, right))))
    monkeypatch.setattr(line_dedup, "_BYTES", 900)
    assert whole == set(zip(*(x.tolist() for x in line_dedup.alike_lines(lines, left, right)))) == {(i, i + 1) for i in range(0, 60, 2)}


def test_tiles_join_alike_lines_and_compare_few_pairs_in_full(monkeypatch):
    # made-up lines: each group shares a template, and some pairs a longer part
    lines = [" ".join(_words(i // 2 % 3, 12) + _words(1000 + i // 2, 2 + i % 40) + [str(i)]) for i in range(240)]
    near = {(i, j) for i in range(240) for j in range(i) if line_dedup.line_similarity(lines[i], lines[j]) >= 0.75}
    tile = np.arange(240) % 2
    rows = pa.table({"low": np.zeros(240, np.int64), "high": np.ones(240, np.int64), "tile": tile, "id": np.arange(240),
                     "component": np.arange(240), "line": lines})
    compared, whole = [], line_dedup.line_similarity
    monkeypatch.setattr(line_dedup, "line_similarity", lambda a, b: compared.append((a, b)) or whole(a, b))
    monkeypatch.setattr(line_dedup, "_alike_places", lambda lines, first: pytest.fail("compared all lines in full"))
    found = line_dedup._tile_links(rows)
    want = stars(*np.array([p for p in near if tile[p[0]] != tile[p[1]]]).T)
    got = stars(*(x.to_numpy() for x in found.columns))
    assert len(want[0]) > 20 and [x.tolist() for x in got] == [x.tolist() for x in want]
    assert len(compared) <= 240


def test_near_copies_meet_among_many_lines_of_one_template(spark):
    # made-up lines: a common template, a part that two lines share, and a word of their own
    template, rng = " ".join(_words(70, 9)), np.random.default_rng(8)
    lines = [f"{template} {' '.join(_words(1000 + i // 2, 6))} {rng.integers(10**4)}" for i in range(1400)]
    rows = spark.createDataFrame(list(enumerate(lines)), "id bigint, line string").coalesce(1)
    lists = {}
    for r in rows.mapInArrow(line_dedup._bands, "key bigint, id bigint, size bigint").collect():
        lists.setdefault(r.key, set()).add(r.id)
    assert max(map(len, lists.values())) > 500
    near = [i for i in range(0, len(lines), 2) if line_dedup.line_similarity(lines[i], lines[i + 1]) >= 0.75
            and any({i, i + 1} <= x for x in lists.values())]
    removed = {r.doc_id for r in line_dedup.drop_repeated_lines(_documents(spark, lines)).where("removed_lines = 1").collect()}
    assert len(near) > 600 and {i + 1 for i in near} <= removed


def test_ids_equal_those_of_the_tokenizer():
    path = vocabulary_path()
    own, other = encoder(path), Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(st.sampled_from(" \n\t\r  　\x85ab'sé日1.<|endoftext|>"), max_size=30), min_size=1, max_size=5))
    def same(texts):
        found = [ids.tolist() for ids in own.encode_all(pa.array(texts))]
        assert found == [other.encode(t, add_special_tokens=False).ids for t in texts]

    same()


def test_memory_does_not_grow_with_the_length_of_a_text():
    measure = """
import pyarrow as pa, resource
from crossfold.llm.tokens import encoder, vocabulary_path
coding, peaks = encoder(vocabulary_path()), []
text = " ".join(f"word{i % 9973} {i}" for i in range(2_000_000))
for size in (4 << 20, 1 << 25):
    assert sum(map(len, coding.encode_all(pa.array([text[:size]])))) > size / 8
    peaks.append(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss >> 10)
print(peaks[1] - peaks[0], len(text) >> 20)
"""
    grown, _ = map(int, subprocess.run([sys.executable, "-c", measure], capture_output=True, text=True, check=True).stdout.split())
    assert grown < 250  # MB, of which the text's ids and bytes take most


def test_every_cut_piece_has_the_tokenizers_ids(spark):
    texts = [" ".join(_words(i, 900 * (i % 3))) for i in range(9)] + [None, "", " x  y\n", "same", "same"]
    theirs, want = Tokenizer.from_file(vocabulary_path()), set()
    for i, text in enumerate(texts):
        ids = theirs.encode(text or "", add_special_tokens=False).ids + [0]
        parts = [(at, ids[at : at + 300]) for at in range(0, len(ids), 300)]
        want |= {(i, at, len(x), zlib.crc32(struct.pack(f"<{len(x)}I", *x)), len(ids)) for at, x in parts}
    got = [tuple(r) for r in packing.token_pieces(_documents(spark, texts), 300).collect()]
    assert len(got) == len(want) and set(got) == want
    assert packing.token_pieces(_documents(spark, texts).where("false")).count() == 0


def test_packing_keeps_every_id_within_the_limits(spark):
    texts = [" ".join(_words(i, 5 + 37 * i % 900)) for i in range(120)] + [None, "", "tail "]
    pieces = packing.token_pieces(_documents(spark, texts), 256)
    limits = packing.Limits(256, 3, 200)
    rows = packing.pack(pieces.withColumn("loss", F.col("length") * 0.5), F.struct("doc_id", "start"), "length", "loss", limits, 32).toPandas()
    assert (rows.groupby("doc_id").length.sum() == rows.groupby("doc_id").doc_tokens.first()).all() and len(set(rows.doc_id)) == len(texts)
    by = rows.sort_values("offset").groupby("sequence_id")
    assert by.length.sum().max() <= 256 and by.size().max() <= 3 and by.loss.sum().max() <= 200
    assert ((by.length.cumsum() - rows.length) == rows.offset).all()


def test_fingerprints_merge_and_estimate(spark):
    a, b = _words(1, 3000), _words(2, 1500)
    texts = [" ".join(a), " ".join(a[:1500] + b), "", "two words"]
    rows = _documents(spark, texts).select("doc_id", F.lit(1).alias("all"), fingerprints.fingerprint(F.col("text")).alias("fingerprint"))
    one, two, none, short = [r.fingerprint for r in rows.orderBy("doc_id").collect()]
    pair = spark.createDataFrame([(one, two)], "a string, b string")
    near, inside, count = pair.select(fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")),
                                      fingerprints.distinct_shingles(F.col("a"))).first()
    assert abs(near - 1 / 3) < 0.13 and abs(inside - 0.5) < 0.2 and abs(count - 2996) < 900 and none == ""
    union = np.unique(np.concatenate([fingerprints.unpack_hashes(x) for x in (one, two, short)]))[: fingerprints.SIZE]
    (merged,) = fingerprints.merge_fingerprints(rows.repartition(3), "all").collect()
    assert merged.fingerprint == fingerprints.pack_hashes(union)


def test_mix_meets_its_targets(spark):
    texts = [" ".join(["w"] * (1 + i % 50)) for i in range(900)] + [None, ""]
    got = mixing.mix_sources(_documents(spark, texts, ["a", "a", "a", "b", None])).toPandas()
    assert len(got) == len(texts) and got.copies.max() <= 2
    got["taken"] = got["copies"] * got["size"]
    by = got.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    assert abs(by.target.sum() - 1.5 * got["size"].sum()) < 1e-6 and (by.target <= 2 * by["size"] + 1e-9).all()
    assert ((by.target - by.taken).abs() <= 50).all()


def test_shards_move_only_to_the_new_one(spark):
    rows = spark.range(5000).withColumn("slot", F.lit("old"))
    got = sharding.assign_shards(rows, "id", 16).toPandas()
    moved = got[got.shard != got.grown_shard]
    assert set(moved.grown_shard) == {16} and 0.03 < len(moved) / len(got) < 0.09
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in got.groupby("shard"))


def test_held_out_texts_are_recognised(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet"
    rows = spark.read.parquet(folder)
    test = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    net = language_id.fit(rows.where(~test), most=600)
    got = rows.where(test).select("lang", language_id.identify(net, F.col("text")).alias("f")).where("lang is not null").toPandas()
    assert np.mean([f["lang"] == x for x, f in zip(got.lang, got.f)]) > 0.95
    odd = _documents(spark, [None, "", "12 !?"]).select(language_id.identify(net, F.col("text")).alias("f")).select("f.*")
    assert [tuple(r) for r in odd.collect()] == [("und", 0.0)] * 3
    assert language_id.fit(rows.where("false")) is None


def test_language_tasks_hold_texts_without_pandas():
    # each Python process of a task would load it, and copy a batch's texts into its strings
    check = "import sys, crossfold.llm.language_id; print('pandas' in sys.modules)"
    run = subprocess.run([sys.executable, "-c", check], capture_output=True, text=True, check=True)
    assert run.stdout.strip() == "False"


def test_a_rare_language_is_learned_from_all_parts_of_long_texts(spark):
    # made-up languages: the rare one has other letters, and opens with a header in the common one
    common = [" ".join(rng.choice(["lorem", "ipsum", "dolor", "sit"], 60)) for rng in map(np.random.default_rng, range(3000))]
    rare = [common[i] * 8 + " ".join(np.random.default_rng(i).choice(["zhq", "xwk", "qyj", "kzx"], 3000)) for i in range(6)]
    rows = [(i, t, "en" if i < 3000 else "zz") for i, t in enumerate(common + rare)]
    net = language_id.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), most=300)
    assert net.labels == ["en", "zz"]
    odd = spark.createDataFrame([("kzx zhq xwk qyj " * 20,), ("dolor sit lorem " * 20,)], "text string")
    assert [r.f.lang for r in odd.select(language_id.identify(net, F.col("text")).alias("f")).collect()] == ["zz", "en"]
