import hashlib
import os
import random
import string
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm.blocks import expand
from cohortlens.llm.cover_tree import nearest_by_inner_product
from cohortlens.llm.fingerprints import digests, fingerprint_with_next, likeness
from cohortlens.llm.packing import best_pattern, pack_documents, solve_patterns
from cohortlens.llm.token_ids import tokenizer_json, write_word_blocks
from cohortlens.llm.token_matrix import best_fit_decreasing, token_matrix
from cohortlens.llm.toxicity import _Fold, fold, learn_lexicon, score_toxicity
from tests.llm.frames import documents, repeated_texts, sentence


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 0.5, (12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(0, 0.05, 8)).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[i][1]) for i in range(30)]  # ties
    odd = [(2000, None), (2001, [None] + [0.1] * 7), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (2050, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict = {}
    for r in nearest_by_inner_product(df, df.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    ids = np.array([i for i, _ in rows])
    x = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64)
    want = {}
    for q in np.flatnonzero(ids % 10 == 0):
        score = x @ x[q]
        want[int(ids[q])] = [(int(ids[j]), int(score[j])) for j in np.lexsort((ids, -score)) if j != q][:5]
    assert got == want
    assert nearest_by_inner_product(df.limit(0), df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokens():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_packed_documents_hold_every_token_once(spark, tokens):
    rows = repeated_texts(4) + [(900, "it's   o'clock, DON'T! 12 é ́x \x1c tail"), (901, "river " * 700)]
    pieces = pack_documents(documents(spark, rows), tokenizer_json(), capacity=256).collect()
    by_doc: dict = {}
    for r in sorted(pieces, key=lambda r: (r.id, r.piece)):
        by_doc.setdefault(r.id, []).append(r)
    assert by_doc.keys() == {i for i, _ in rows}
    for i, text in rows:
        ids = tokens(text)
        assert [r.start for r in by_doc[i]] == list(range(0, len(ids), 256))
        for r in by_doc[i]:
            part = np.array(ids[r.start:r.start + 256], "<u4")
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(part.tobytes()))
    rows_of: dict = {}
    for r in pieces:
        rows_of.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in rows_of.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(rows_of) <= 1.05 * sum(r.length for r in pieces) / 256 + 1


def test_punctuation_and_case_change_no_token(spark, tokens):
    rng = random.Random(3)
    signs = string.ascii_letters * 2 + string.punctuation * 2 + "0123456789 \t\x01\x1c\xa0éÉßİıǰẖ…—’中\u0301\u0307\u030c\u0331"
    odd = ["<|endoftext|>", "x.<|endoftext|>,Y", "<|ENDOFTEXT|>", "<|", "|>", "'S", "'re", "n't", "DON'T!", "h\u0331", "H\u0331", "J\u030c"]
    rows = [(i, "".join(rng.choice(odd) if rng.random() < 0.1 else rng.choice(signs) for _ in range(rng.randrange(60))))
            for i in range(3000)]  # made up for this test, with the tokenizer's own markers among the text
    rows += [(3000, None), (3001, ""), (3002, " \n ")]
    found: dict = {}
    for r in pack_documents(documents(spark, rows), tokenizer_json(), capacity=256).collect():
        found[r.id] = (r.length, r.ids_crc32)
    assert found == {i: (len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ((i, tokens(t)) for i, t in rows)}
    assert [r.segment_ends for r in token_matrix(documents(spark, rows[-3:]).coalesce(1), tokenizer_json()).collect()] == [[0, 1, 2, 3]]


def test_a_word_is_kept_once_whatever_marks_stand_beside_it(spark):
    df = documents(spark, [(1, "river, (river) river. river; 'river'"), (2, "river... [river] river!")]).coalesce(1)
    blocks = write_word_blocks(df, tokenizer_json(), "doc_id", "text").collect()
    kept = [expand(b.word).tobytes()[a - n:a].decode() for b in blocks
            for n, a in zip(expand(b["size"], "i4").tolist(), np.cumsum(expand(b["size"], "i4")).tolist())]
    assert sorted(kept) == sorted(["river", ",", "(", ")", ".", ";", "'river'", "...", "[", "]", "!"])


def test_patterns_cover_every_length_exactly():
    rng = np.random.default_rng(1)
    for n in (0, 1, 50, 3000):
        counts = np.bincount(rng.integers(1, 101, n), minlength=101)
        covered = np.zeros(101, int)
        used = solve_patterns(counts, 100, rounds=50)
        for pattern, times in used:
            assert pattern.sum() <= 100
            covered += times * np.bincount(pattern, minlength=101)
        assert (covered == counts).all()
        assert sum(t for _, t in used) <= 1.02 * (np.arange(101) @ counts) / 100 + 60
    value = np.array([0, 0, 3, 4, 0, 8.5, 0, 0])
    assert sorted(best_pattern(value, 7).tolist()) == [2, 5]


def test_token_matrix_restores_every_document(spark, tokens):
    rows = repeated_texts(5)
    found: dict = {}
    for r in token_matrix(documents(spark, rows), tokenizer_json(), capacity=128).collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == 128 and r.segment_ends[0] == 0 and len(r.segment_ends) == len(r.doc_id) + 1
        for doc, start, a, b in zip(r.doc_id, r.first_position, r.segment_ends, r.segment_ends[1:]):
            found.setdefault(doc, {})[start] = ids[a:b].tolist()
    assert {i: sum((x[k] for k in sorted(x)), []) for i, x in found.items()} == {i: tokens(t) for i, t in rows}


def test_best_fit_takes_the_fullest_bin():
    where, offset = best_fit_decreasing(np.array([5, 6, 4, 3, 2]), 10)
    assert where.tolist() == [1, 0, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_fingerprints_compare_with_edit_and_next(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, rng.choice([0, 1, 5, 40, 400, 3000]))) for i in range(0, 80, 2)]
    rows += [(81, rows[10][1]), (83, None), (85, rows[5][1]), (87, rows[5][1])]
    got = {r.id: r for r in fingerprint_with_next(documents(spark, rows).repartition(3)).collect()}
    ordered = [(i, t or "") for i, t in sorted(rows)]
    assert got.keys() == {i for i, _ in rows}
    same: dict = {}
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        k = len(text) // 4
        edited = text[:len(text) - k] + after[:k]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for t, f in ((text, r.fingerprint), (edited, r.edited_fingerprint)):
            assert same.setdefault(t, f) == f
        if len(text) > 2000 and len(after) > 2000:
            assert r.near_edited > 0.5 and (r.near_next < 0.2 or text == after)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert got[85].near_next == 1
    assert fingerprint_with_next(documents(spark, rows).where("doc_id < -1")).count() == 0


def test_short_texts_are_like_their_edited_copies(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(3, 8)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(4, 40)))) for i in range(200)]
    got = fingerprint_with_next(documents(spark, rows)).collect()
    assert min(r.near_edited for r in got) > 0.3 and np.mean([r.near_edited for r in got]) > 0.6
    assert np.mean([r.near_next for r in got]) < 0.1
    text = np.frombuffer(" ".join(word() for _ in range(200)).encode(), np.uint8)
    for n in range(12, 700):
        a, b = (digests(text[:k], np.array([0, k]), np.full(1 << 16, 9))[0] for k in (n, n + 3))
        assert likeness(a, b) > 0.6


def test_folding_undoes_disguises():
    table = _Fold()
    assert fold("1Dіоt, Tr4$h!\nCAFÉ", table) == " idiot trash cafe "


def test_toxicity_on_held_out_rows(spark):
    # Insults and disguised spellings made up for the test.
    rng = random.Random(7)
    def text(bad):
        words = sentence(rng, 60).split(" ")
        if bad:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["grumbler", "Grumb1ing", "nitwitty", "nіtwіt"])
        return " ".join(words)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows[:400] + [(9000, None, None)], "id long, text string, toxic int")
    docs = documents(spark, [(i, t) for i, t, _ in rows[400:]] + [(9001, None), (9002, "")])
    got = {r.id: r.score for r in score_toxicity(docs, labelled).collect()}
    assert all((got[i] >= 0.5) == bool(y) for i, _, y in rows[400:])
    assert got[9001] == got[9002] < 0.5
    assert learn_lexicon(labelled.where("toxic = 0"))[0] == {}
