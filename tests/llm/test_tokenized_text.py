"""Packing, fill-in-the-middle and token alignment against plain Python versions, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripgraph.llm import alignment, infill, packing
from tripgraph.llm.alignment import common_ends, merge_path

ODD_TEXTS = [
    None, "", " ", "  ", "\n", " \t\n x", "a", "plain words here", "trailing space ", "two  spaces\n\nand lines \n ",
    "It's the <|endoftext|> token's text", "wide \n\nspace 　  \n x", "é  à la carte\u0085 \u0085b", "ΟΔΟΣ ΣΑΣ İstanbul ÀÉ",
    "é combining ́ alone", "under▁score ▁", "中文没有空格的文本。 日本語 テスト", "👩‍👩‍👧 family 🏳️‍🌈", "tab\tand\x0bform\x0cfeed\x1cfile\x1f sep",
    "1234567 3.14 ½ ²", "don't WE'LL ''s 's (it's)", "x" * 3000, "word " * 3000, "<P>marked", "a<S b> <M", "zero\x00byte", "﻿mark ﻿", "a \n b", "  lead",
]


def made_up_texts() -> list[tuple[int, str | None]]:
    chance = random.Random(11)
    letters = "abcdefgé ß\n\t .,'’-  中Σ0"
    texts = ["".join(chance.choice(letters) for _ in range(chance.randint(1, 400))) for _ in range(60)]
    return list(enumerate([*ODD_TEXTS, *texts, texts[0], texts[0]], start=-2))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, 7, "clash") for i, text in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, length int, ids string").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.filter("doc_id IS NULL")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_doc(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


def test_infill_examples_match_a_plain_cut(documents, empty):
    rows = by_doc(infill.example_digests(documents))
    assert len(rows) == len(made_up_texts())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    forms = Counter()
    for i, text in made_up_texts():
        text, row = text or "", rows[i]
        tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        key = hashlib.sha256(f"42:{i}".encode()).hexdigest()
        h = [int(key[k : k + 8], 16) for k in range(0, 32, 8)]
        low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 80:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        forms[expected[0]] += 1
        assert (row["form"], row["prefix_chars"], row["middle_chars"]) == expected[:3]
        assert (row["n"], row["output_sha256"], row["restored_sha256"]) == (len(tokens), digest(expected[3]), digest(text))
    assert len(forms) == 3
    assert infill.example_digests(empty).count() == 0


def test_unit_places_across_blocks():
    data = np.frombuffer(("né  " * 900).encode(), np.uint8)
    blocks = infill.TextBlocks(data, np.array([0, 5, 5, 2000, len(data)]))
    units = np.arange(0, 903)
    places = blocks.find(units)
    assert blocks.counts(places)[0].tolist() == units.tolist()
    assert (np.diff(places) > 0).all()


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packed_documents_hold_the_tokenizers_ids(documents, capacity):
    content = open(tokenizer_path("word_bpe_49k.json")).read()
    tokenizer = Tokenizer.from_str(content)
    packed = packing.pack(packing.token_pieces(documents, content, capacity), capacity).cache()
    pieces = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row["start"] == row["piece"] * capacity and len(row["ids"]) == 4 * row["length"]
        pieces[row["doc_id"]].append(bytes(row["ids"]))
    for i, text in made_up_texts():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(pieces[i]), "<u4").tolist() == ids, repr(text)
        assert all(len(piece) == 4 * capacity for piece in pieces[i][:-1])
    sequences = {row["sequence_id"]: bytes(row["ids"]) for row in packing.filled_sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 4 * capacity
    for row in packed.collect():
        assert sequences[row["sequence_id"]][4 * row["offset"] :].startswith(bytes(row["ids"]))
    total = sum(map(len, sequences.values())) // 4
    assert total == packed.selectExpr("sum(length)").first()[0]
    assert len(sequences) <= -(-total // capacity) + 2


def test_packing_keeps_repeated_rows_and_empty_tables(spark, empty):
    content = open(tokenizer_path("word_bpe_49k.json")).read()
    assert packing.packed_digests(empty, content).count() == 0
    rows = [(None, 0, 3)] * 5 + [(1, 0, 8), (2, 0, 5)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), 8).collect()
    places = {(row["sequence_id"], row["offset"]) for row in packed}
    assert len(packed) == len(places) == 7 and len({sequence for sequence, _ in places}) == 4
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack(spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8)


@pytest.mark.parametrize("seed", range(6))
def test_plans_fill_sequences_almost_fully(seed):
    chance = np.random.default_rng(seed)
    capacity = 256
    counts = chance.integers(0, [3, 40, 5000][seed % 3], capacity + 1) * (chance.random(capacity + 1) < [1, 0.2][seed % 2])
    counts[0] = 0
    plan = packing.plan_sequences(counts, capacity)
    lengths = np.repeat(np.arange(capacity + 1), counts)
    sequence, offset = plan.place(np.arange(len(lengths)))
    order = np.lexsort([offset, sequence])
    sequence, offset, lengths = sequence[order], offset[order], lengths[order]
    begins = np.diff(sequence, prepend=-1) > 0
    assert (offset[begins] == 0).all() and begins.sum() == plan.sequences
    follows = np.flatnonzero(~begins)
    assert (offset[follows] == offset[follows - 1] + lengths[follows - 1]).all()
    assert (offset + lengths).max() <= capacity
    large = (lengths > capacity // 2).sum()  # no two of these share a sequence
    slack = 1.15 if seed % 2 else 1.02  # few distinct lengths cannot fill every gap
    assert plan.sequences <= slack * max(large, lengths.sum() / capacity) + 2


def test_merge_path_pieces_are_equal_and_complete(monkeypatch):
    chance = np.random.default_rng(3)
    monkeypatch.setattr(alignment, "PIECE_ENDS", 7)
    for size in (0, 1, 50, 400):
        a, b = (np.unique(chance.integers(0, 900, size)) for _ in range(2))
        at_a, at_b = common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        cuts = merge_path(a, b, 5)
        assert np.ptp(np.diff(cuts[0] + cuts[1])) <= 1
        merged = sorted([(x, 0) for x in a.tolist()] + [(x, 1) for x in b.tolist()])
        for i, j in zip(*cuts, strict=True):
            assert sum(side == 0 for _, side in merged[: i + j]) == i


def test_alignment_matches_whole_texts(documents, empty):
    byte_json, model = open(tokenizer_path("byte_bpe_50k.json")).read(), open(tokenizer_path("piece_bpe_32k.model"), "rb").read()
    byte_level = Tokenizer.from_str(byte_json)
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    letters = {letter: byte for byte, letter in packing.byte_letters().items()}

    def piece_bytes(i: int) -> bytes:
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    groups, links = {}, {}
    for i, text in made_up_texts():
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        a_bytes = [bytes(letters[x] for x in byte_level.id_to_token(k)) for k in a]
        b_bytes = [piece_bytes(k) for k in b]
        groups[i], links[i] = [], []
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            continue
        ends = set(np.cumsum([*map(len, a_bytes)]).tolist()) & set(np.cumsum([*map(len, b_bytes)]).tolist())
        ends_a, ends_b = ({int(end): k for k, end in enumerate(np.cumsum([*map(len, side)]))} for side in (a_bytes, b_bytes))
        at = (0, 0)
        for end in sorted(ends):
            groups[i].append((a[at[0] : ends_a[end] + 1], b[at[1] : ends_b[end] + 1]))
            links[i].append((a[ends_a[end]], b[ends_b[end]]))
            at = (ends_a[end] + 1, ends_b[end] + 1)
    counts = Counter(link for found in links.values() for link in found)
    best = defaultdict(int)
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    rows = by_doc(alignment.align_tokens(documents, byte_json, model))
    for i, text in made_up_texts():
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups[i])
        row = rows[i]
        assert row["groups"] == shown, repr(text)
        assert (row["n_a"], row["n_b"]) == tuple(sum(len(group[k]) for group in groups[i]) for k in (0, 1))
        assert row["n_groups"] == row["n_links"] == len(links[i])
        assert row["n_best"] == sum(counts[link] == best[link[1]] for link in links[i])
        assert row["count_sum"] == sum(counts[link] for link in links[i])
    digests = by_doc(alignment.alignment_digests(documents, byte_json, model))
    assert {row["groups_sha256"] for i, row in digests.items() if not groups[i]} == {""}
    assert alignment.alignment_digests(empty, byte_json, model).count() == 0


def test_piece_checksums_are_those_of_the_ids(documents):
    content = open(tokenizer_path("word_bpe_49k.json")).read()
    ids = {(row["doc_id"], row["piece"]): zlib.crc32(row["ids"]) for row in packing.token_pieces(documents, content).collect()}
    digests = packing.packed_digests(documents, content).collect()
    assert {(row["doc_id"], row["piece"]): row["ids_crc32"] for row in digests} == ids
