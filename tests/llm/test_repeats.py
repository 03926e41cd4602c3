import random
import re
import sys
from pathlib import Path

import pyarrow as pa
import pytest

from cohortlens.llm.suffix_dedup import maximal_repeats, remove_repeated_bytes
from cohortlens.llm.window_dedup import remove_repeated_windows
from tests.llm.frames import documents, repeated_texts


def kept_tokens(rows, tokens, window):
    """Brute force: the tokens left of each document, and how many there were."""
    first: dict = {}
    for i, t in rows:
        x = tokens(t or "")
        for k in range(len(x) - window + 1):
            first[tuple(x[k:k + window])] = min(i, first.get(tuple(x[k:k + window]), i))
    out = {}
    for i, t in rows:
        x = tokens(t or "")
        gone = set()
        for k in range(len(x) - window + 1):
            if first[tuple(x[k:k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (x, gone)
    return out


@pytest.mark.parametrize("partitions", [1, 5])
def test_word_windows_match_brute_force(spark, partitions):
    rows = repeated_texts(1)
    got = {r.id: r for r in remove_repeated_windows(documents(spark, rows).repartition(partitions)).collect()}
    want = kept_tokens(rows, lambda t: t.encode().split(), 50)
    assert got.keys() == want.keys()
    for i, (words, gone) in want.items():
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert got[i].kept.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
    assert sum(r.n_removed for r in got.values()) > 500


@pytest.mark.parametrize("partitions", [1, 5])
def test_byte_strings_match_brute_force(spark, partitions):
    rows = repeated_texts(2)
    got = {r.id: r for r in remove_repeated_bytes(documents(spark, rows).repartition(partitions)).collect()}
    want = kept_tokens(rows, lambda t: t.encode(), 50)
    assert got.keys() == want.keys()
    for i, (data, gone) in want.items():
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), len(gone)), i
        assert got[i].kept == bytes(c for k, c in enumerate(data) if k not in gone)
        assert got[i].n_spans == sum(k - 1 not in gone for k in gone)
    assert sum(r.n_removed for r in got.values()) > 5000


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_workers_give_back_the_memory_of_finished_blocks(spark):
    rng = random.Random(4)
    # made-up texts of random letters, about two blocks of them
    docs = documents(spark, [(i, "%x" % rng.getrandbits(4 * 12_000)) for i in range(1000)]).coalesce(1)
    assert remove_repeated_bytes(docs).agg({"n_removed": "sum"}).first()[0] == 0

    def held(batches):
        for _ in batches:
            status = Path("/proc/self/status").read_text()
            yield pa.record_batch({"mb": pa.array([int(re.search(r"RssAnon:\s+(\d+)", status)[1]) >> 10])})

    found = [r.mb for r in spark.range(0, 64, 1, 16).mapInArrow(held, "mb long").collect()]
    assert max(found) < 150, found


def test_no_documents(spark):
    none = documents(spark, [(1, "a")]).where("doc_id > 1")
    assert remove_repeated_windows(none).count() == 0
    assert remove_repeated_bytes(none).count() == 0


def test_maximal_repeats_match_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choice("ab") for _ in range(rng.randint(2, 25)))
        order = sorted(range(len(text)), key=lambda i: text[i:])
        common = [0] + [next((k for k, (x, y) in enumerate(zip(text[i:], text[j:])) if x != y), min(len(text) - i, len(text) - j))
                        for i, j in zip(order, order[1:])]
        before = [ord(text[i - 1]) if i else -1 for i in order]
        got = {(text[order[a]:order[a] + n], frozenset(order[a:b]), low)
               for n, a, b, low in maximal_repeats(common, before, order, 2)}
        want = set()
        for n in range(2, len(text)):
            for s in {text[i:i + n] for i in range(len(text) - n + 1)}:
                at = [i for i in range(len(text)) if text.startswith(s, i)]
                left, right = ({text[i - 1] if i else "^" for i in at}, {text[i + n:i + n + 1] for i in at})
                if len(at) > 1 and len(left) > 1 and len(right) > 1:
                    want.add((s, frozenset(at), min(at)))
        assert got == want
