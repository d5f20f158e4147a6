"""Sample documents for tests. All texts are synthetic, and the malformed and low-quality ones are intentional."""

import random
import re

SCHEMA = "doc_id bigint, text string, source string"

# Column and variable names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key kept size hash digest words body n_words source_key threshold epochs budget weight first owner seed"
    " start ids length piece offset sequence_id part slot score label ngram target text_hash matches"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi nu pé ra si to vu ze ña bri".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with words randomly replaced, inserted or removed."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.randrange(4)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def to_document_rows(texts) -> list[tuple]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "a"),
    (1, generate_text(1, 80), "a"),
    (2, generate_text(1, 80), None),
    (3, generate_text(1, 80).replace(" ", " \t"), "b"),
    (4, generate_text(4, 60_000), "b"),
    (5, generate_text(4, 59_000), "b"),
    (6, None, None),
    (7, "", "a"),
    (8, " \t\n\x0b\x0c\r", "c"),
    (9, "one", "a"),
    (10, "ONE", "é"),
    (11, "x" * 50_000, "a"),
    (12, "no break   😀 \x00 日本語 " + generate_text(12, 30), ""),
    (13, generate_text(13, 70), "a"),
    (13, generate_text(14, 70), "a"),
    (None, generate_text(1, 80), "a"),
    (None, generate_text(15, 70), "b"),
    (None, None, None),
    (-(2**63), generate_text(16, 20), "a"),
    (2**63 - 1, generate_text(16, 20), "a"),
]
