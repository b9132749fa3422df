"""Small tables that the tests build, odd rows included."""

import random

SYLLABLES = ["tor", "an", "el", "is", "mu", "ré", "kö", "va", "sh", "don", "'s", "lu"]


def words(count: int, seed: int) -> str:
    rng = random.Random(seed)
    made = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]
    return " ".join(w.capitalize() + rng.choice(["", ",", ".\n", " 12", "!!"]) for w in made)


def odd_texts() -> list:
    """Null, empty, blank, very long and repeated texts, white space of other
    kinds, special strings of tokenizers, text without blanks."""
    return [None, "", " ", "\n\t ", "a", "A", "one two", "One  TWO", words(40, 1), words(40, 1), words(9000, 2),
            "x\x85y\x1cz w", "<|endoftext|> a<|startoftext|>b", "本語の文章。" * 300, "ab" * 4000, "  lead\r\n\r\ntrail  ",
            "é É ſt K ΑΣ", "don't DON'T we'll 'sit", words(300, 3), words(300, 4)]


def odd_documents(spark):
    """Rows of odd texts, one id repeated, one null, and columns whose names
    the operators use themselves."""
    texts = odd_texts()
    rows = [(i, t, f"key{i}", i * 2, "row") for i, t in enumerate(texts)]
    rows += [(8, texts[8], "key8", 16, "row"), (None, "one two", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, length long, id string").repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")
