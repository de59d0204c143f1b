"""Small texts, invented for these tests, that operators must handle: odd ones first."""

import random

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A b", "the the the the", "x\ny\nx\n x\nx", "é É ß ñandú 名前 \U0001f600 k̈o",
    "tab\tand\x0bvertical\x0cform\rreturn", "no break space", "a,b;c  d", "#tag $1 50% a|b <i>", "word " * 700,
]


def made_up_texts(n: int, seed: int = 5, vocabulary: int = 60, most: int = 120) -> list[str]:
    """Random lines of random words; some lines and texts repeat."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 8))) for _ in range(vocabulary)]
    texts: list[str] = []
    for _ in range(n):
        if texts and rng.random() < 0.2:
            texts.append(rng.choice(texts))
            continue
        lines = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(1, most // 10))]
        texts.append("\n".join(lines + [rng.choice(lines)] * rng.randint(0, 2)))
    return texts
