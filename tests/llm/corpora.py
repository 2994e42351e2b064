"""Small test corpora and pure-Python helpers. All texts are synthetic."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.frames import create_local_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "One two",
    "ONE  two\n",
    "Éa éa ÉA no\xa0break  wide　 gap \x85 next",
    "漢字 🙂🙂 \x00 nul",
    "12 345 ?!",
    "a a a a a a a a a a a a",
    "it's  they'll\n\n  don't ▁marked <s> <|endoftext|> #*$%&|<>",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text) if lower else text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def frame(
    spark: SparkSession, rows: Iterable[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns declared in ``extra_ddl``."""
    return create_local_frame(
        spark, list(rows), f"doc_id long, text string{extra_ddl}"
    ).coalesce(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named columns plus one with a dotted name, each with its own name as the value."""
    return docs.withColumns({name: F.lit(name) for name in (*names, "odd.name")})


def connected_component_labels(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
