"""Token ids, packing and packed rows: exact round trips on made-up and odd texts."""

import os
import random
from collections import defaultdict

import numpy as np
import tokenizers

from made_up import ODD_TEXTS
from tidewater.llm import sequence_packing, token_output
from tidewater.llm.token_ids import cut, document_pieces


def _ids(text):
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*whole.encode(text or "", add_special_tokens=False).ids, 0]


def test_pieces_hold_the_tokenizers_ids(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    found = defaultdict(list)
    for r in document_pieces(docs, 64).orderBy("doc_id", "piece").collect():
        assert r.start == len(found[r.doc_id]) and r.length <= 64 and (r.piece == 0 or r.length == 64)
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {k: _ids(t) for k, t in enumerate(ODD_TEXTS)}
    assert cut(130, 64) == [(0, 2), (2, 66), (66, 130)]


def test_very_long_white_space(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_000_000, "word " * 400_000]
    pieces = document_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2048)
    found = defaultdict(list)
    for r in pieces.orderBy("doc_id", "piece").collect():
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {k: _ids(t) for k, t in enumerate(texts)}


def test_sequences_are_gapless_and_few(spark):
    rng = random.Random(4)
    pieces = spark.createDataFrame([(k, rng.randint(1, 100)) for k in range(4000)], "doc_id long, length long")
    rows, filled = sequence_packing.pack(pieces, 100, lots=2).collect(), defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 100
    assert len(rows) == 4000 and len(filled) <= 1.01 * sum(r.length for r in rows) / 100 + 2


def test_each_piece_goes_where_the_sum_of_squares_is_least():
    rng, open_sequences = random.Random(5), sequence_packing.OpenSequences(12, 0)
    for _ in range(500):
        length, before = rng.randint(1, 12), open_sequences.counts.copy()
        _, offset = open_sequences.place(length)

        def squares(gap):
            after = before.copy()
            after[gap] -= 1
            after[gap - length] += gap > length
            return int((after[1:12].astype(int) ** 2).sum())

        options = [g for g in range(length, 12) if before[g]]
        assert squares(12 - offset) == min(map(squares, options)) if options else offset == 0


def test_best_fit_rows():
    rng = random.Random(6)
    for _ in range(100):
        lengths = sorted((rng.randint(1, 30) for _ in range(rng.randint(0, 80))), reverse=True)
        gaps = []
        for n in lengths:
            fits = [g for g in gaps if g >= n]
            gaps.remove(min(fits)) if fits else None
            gaps.append((min(fits) if fits else 30) - n)
        rows = token_output.best_fit(lengths, 30)
        assert sorted(30 - sum(lengths[i] for i in row) for row in rows) == sorted(gaps)


def test_packed_rows_round_trip(spark):
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS)], "doc_id long, text string")
    found = defaultdict(dict)
    for r in token_output.packed_rows(docs, 128).collect():
        ids, positions, ends = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u4"), r.cumulative_lengths
        assert len(ids) == 128 and ends[0] == 0 and ends[-1] == r.n_tokens
        for segment, a, b in zip(r.segments, ends[:-1], ends[1:], strict=True):
            assert positions[a:b].tolist() == list(range(b - a))
            found[segment.doc_id][segment.start] = ids[a:b].tolist()
    assert {k: sum((v for _, v in sorted(x.items())), []) for k, x in found.items()} == {k: _ids(t) for k, t in enumerate(ODD_TEXTS)}


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert sequence_packing.pack_documents(odd_docs).select("doc_id", "piece").where("piece = 0").count() == odd_docs.count()
    assert sequence_packing.pack_documents(no_docs).count() == 0 and token_output.packed_rows(no_docs).count() == 0
