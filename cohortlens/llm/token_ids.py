"""Token ids of whole texts, with each distinct word tokenised once per corpus."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlens.llm.blocks import exchange, expand, squeeze, write_blocks
from cohortlens.llm.textops import arrow_text, distinct_words, ranges, slices, span_hashes

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_json(path: str | None = None) -> str:
    """The definition of a tokenizer; by default the word-based one in ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)).read_text()


def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; threads only cost memory
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition)


def byte_kinds(tokenizer) -> np.ndarray:
    """For every byte value: 1 for ASCII letters, 2 for marks that the tokenizer never joins with one, else 0.

    Words may be cut between the two without changing their tokens, so "word", "word," and
    "(word" need only be tokenised once. Marks that occur in added tokens don't count.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[list(string.ascii_letters.encode())] = 1
    added = "".join(x.content for x in tokenizer.get_added_tokens_decoder().values())
    split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [text]
    for mark in set(string.punctuation) - set(added):
        if all(len(split(x + mark + x)) == 3 for x in string.ascii_letters):
            kinds[ord(mark)] = 2
    return kinds


def _only_lowers(tokenizer) -> bool:
    """Whether words of ASCII letters reach the tokenizer's model whole, and changed to lower case only."""
    letters, lower = string.ascii_letters, string.ascii_letters.lower()
    return (tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(letters) == lower
            and tokenizer.pre_tokenizer is not None
            and [x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(lower)] == [lower]
            and not any(x.content.isalpha() for x in tokenizer.get_added_tokens_decoder().values()))


def word_tokens(tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number, count, tokens): word i has the ``count[number[i]]`` tokens of entry ``number[i]``.

    Words of ASCII letters go to the tokenizer's model directly, once for all their spellings in
    upper and lower case, if all that the tokenizer does before is to lower them.
    """
    direct = np.zeros(len(words), bool)
    if _only_lowers(tokenizer):
        direct = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
    lower = pc.ascii_lower(words.filter(pa.array(direct))).dictionary_encode()
    model = tokenizer.model
    ids = [[x.id for x in model.tokenize(word)] for word in lower.dictionary.to_pylist()]
    number = np.empty(len(words), np.int64)
    number[direct] = np.asarray(lower.indices)
    number[~direct] = len(ids) + np.arange(len(words) - direct.sum())
    others = words.filter(pa.array(~direct)).to_pylist()
    for a in range(0, len(others), 4096):
        ids += [x.ids for x in tokenizer.encode_batch_fast(others[a:a + 4096], add_special_tokens=False)]
    count = np.fromiter(map(len, ids), np.int64, len(ids))
    return number, count, np.fromiter(chain.from_iterable(ids), np.uint32, int(count.sum()))


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive parts of ``data``, of so many bytes each."""
    at = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(at), pa.py_buffer(data)])


def _picked(tokens: np.ndarray, count: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The tokens of the numbered entries, joined; entry i has ``count[i]`` of them."""
    return arrow_text(_binary(tokens, 4 * count.astype(np.int64)).take(pa.array(number)))[0].view(np.uint32)


def _hashes(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    parts = [span_hashes(letters[at[a]:at[b]], at[a:b] - at[a], at[a + 1:b + 1] - at[a]) for a, b in slices(letters, at)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def write_word_blocks(docs: DataFrame, definition: str, id_col: str, text_col: str) -> DataFrame:
    """Blocks for ``tokenize``: the distinct words, ordered by hash, and each text as their numbers."""
    kinds = byte_kinds(_tokenizer(definition))

    def form(sizes, text):
        coded, bounds = distinct_words(np.frombuffer(text, np.uint8), np.concatenate([[0], np.cumsum(sizes)]), kinds)
        order = np.argsort(_hashes(*arrow_text(coded.dictionary)), kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        letters, at = arrow_text(coded.dictionary.take(pa.array(order)))
        return bounds, place[np.asarray(coded.indices)], np.diff(at).astype(np.int32), letters

    return write_blocks(docs, id_col, text_col, form=form, columns="bounds number size word")


def tokenize(blocks: DataFrame, definition: str, end_id: int, finish: Callable, result: str) -> DataFrame:
    """Token ids of every text of ``write_word_blocks``, each text followed by ``end_id``.

    The tokenizer must treat white-space separated words independently. ``finish(block,
    ids, tokens, bounds)`` gets the tokens of all texts of a block and returns columns.
    """
    def ask(row, shards):
        size, letters = expand(row["size"], "i4"), expand(row["word"])
        at = np.concatenate([[0], np.cumsum(size, dtype=np.int64)]).astype(np.int64)
        first = np.arange(shards, dtype=np.uint64) * np.uint64((2 ** 64 - 1) // shards)
        cuts = np.append(np.searchsorted(_hashes(letters, at), first), len(size))
        for s in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[s], cuts[s + 1]
            yield int(s), squeeze(letters[at[a]:at[b]]), squeeze(size[a:b])

    def answer(table):
        rows = table.to_pylist()
        sizes = [expand(r["size"], "i4") for r in rows]
        coded = _binary(np.concatenate([expand(r["word"]) for r in rows]), np.concatenate(sizes)).dictionary_encode()
        number, count, tokens = word_tokens(_tokenizer(definition), coded.dictionary.cast(pa.large_string()))
        number, done = number[np.asarray(coded.indices)], 0
        for row, size in zip(rows, sizes):
            own = number[done:done + len(size)]
            done += len(size)
            yield row["block"], row["shard"], squeeze(count[own].astype(np.int32)), squeeze(_picked(tokens, count, own))

    def end(row, answers, shards):
        told = sorted(answers.to_pylist(), key=lambda r: r["shard"])
        count = np.concatenate([np.zeros(0, np.int32), *(expand(r["count"], "i4") for r in told)])
        tokens = np.concatenate([np.zeros(0, np.uint32), *(expand(r["token"], "u4") for r in told)])
        number = expand(row["number"], "i4")
        ends = np.concatenate([[0], np.cumsum(count[number], dtype=np.int64)])[expand(row["bounds"], "i8")]
        tokens = np.insert(_picked(tokens, count, number), ends[1:], end_id)
        return finish(row["block"], expand(row["ids"], "i8"), tokens, ends + np.arange(len(ends)))

    return exchange(blocks, ask, answer, end, "word size", "count token", result)


def cut_pieces(bounds: np.ndarray, capacity: int):
    """Text, number, start within the text and length of pieces of at most ``capacity`` tokens."""
    size = np.diff(bounds)
    count = -(-size // capacity)
    text = np.repeat(np.arange(len(size)), count)
    piece = ranges(np.zeros(len(size), np.int64), count)
    return text, piece, piece * capacity, np.minimum(capacity, size[text] - piece * capacity)
