"""Small document tables made up for the tests."""

import random

WORDS = "the of and zebra pillow quartz river lamp stone über café 日本 a in to it on with violet copper".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", str(rng.randint(0, 99))]) for _ in range(n))


def repeated_texts(seed: int = 0, n: int = 60) -> list[tuple[int, str | None]]:
    """Texts with shared passages, copies, edits, odd white space, nulls and empties."""
    rng = random.Random(seed)
    passages = [sentence(rng, k) for k in (12, 30, 60, 90, 200)]
    rows: list[tuple[int, str | None]] = []
    for i in range(n):
        parts = [sentence(rng, rng.randint(1, 80))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages).split(" ")
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "edit"
            parts += [" ".join(passage), sentence(rng, rng.randint(0, 20))]
        rows.append((i * 3, rng.choice([" ", "\n", "\t "]).join(parts)))
    rows += [(1, rows[5][1]), (500, rows[5][1]), (501, rows[7][1]), (4, None), (7, ""), (10, " \n "), (13, "a" * 300),
             (16, "a" * 200), (19, "x y\x85z \x00 \x00"), (-5, rows[9][1])]
    rng.shuffle(rows)
    return rows


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
