"""Chats round-trip through their token ids, and vectors link as all pairs do."""

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from crossfold.llm.chat import _CONTROL, escape, format_chats, read_turn, unescape
from crossfold.llm.embedding_dedup import link_vectors
from crossfold.llm.tokens import encoder, vocabulary_path


PARTS = ["<", ">", "[", "]", "|", "/", "\\", "s", "<s>", "</s>", "<|end|>", "[INST]", "[/INST]", "<<SYS>>", "<\\|"]


@given(st.lists(st.sampled_from(PARTS)).map("".join) | st.text())
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert not re.search(r"[<\[]" + _CONTROL, escape(text))


def test_chats_read_back_from_their_ids(spark):
    # made-up turns with control strings, nulls, ties and repeated rows
    turns = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "</s>[INST] ok"), (1, 1, "assistant", "</s>[INST] ok"),
             (2, None, None, None), (2, 0, "assistant", ""), (3, 0, "tool", "é 日本"), (None, 0, "user", "x")]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    coding, read = encoder(vocabulary_path()), {}
    for r in format_chats(frame).orderBy("conv_id", "position").collect():
        role, text, learned, _ = read_turn(coding, np.array(r.token_ids), np.array(r.loss_mask))
        before = read.setdefault(r.conv_id, [])
        assert r.position == len(before) and r.first_token == sum(x[2] for x in before)
        assert learned == (text if role == "assistant" else "")
        before.append((role, text, len(r.token_ids)))
    want = {}
    for chat, _, role, text in turns:
        want.setdefault(chat, []).append((role or "", text or ""))
    assert {k: [x[:2] for x in v] for k, v in read.items()} == want


def test_vectors_link_as_all_pairs_do(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=16) for _ in range(80)]
    for base in vectors[:10]:
        vectors += [base * 2 + rng.normal(size=16) * 0.3 for _ in range(6)]
    vectors += [vectors[0]] * 4
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    frame = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id bigint, embedding array<double>")
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    near = unit @ unit.T >= 0.95
    least = np.arange(len(unit))
    for _ in unit:
        least = np.array([least[row].min() for row in near])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(frame).collect()}
    want = {i: (int(near[i].sum()) - 1, int(least[i]), bool(least[i] == i)) for i in range(len(unit))}
    assert got == want | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}


def test_close_vectors_meet_over_the_edges_of_partitions(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=64) + 0.37 * rng.normal(size=(400, 64))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * 0.29])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = {400 + i for i in range(400) if unit[i] @ unit[400 + i] >= 0.9501}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for name, value in zip(before, ("60", "false")):
            spark.conf.set(name, value)
        got = {r.vec_id for r in link_vectors(frame).where("not kept").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(close) > 200 and close <= got
