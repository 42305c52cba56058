"""Small invented documents for the tests."""

import random

SYLLABLES = {
    "north": ["ka", "lo", "mi", "ten", "sar", "vel", "dor", "nu"],
    "south": ["zy", "qua", "pho", "xe", "wib", "jut", "gog", "fli"],
    "west": ["bra", "ceh", "rhu", "osk", "eif", "yam", "hup", "ghi"],
}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))
