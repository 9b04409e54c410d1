"""Synthetic text generators and reference implementations shared by the LLM tests."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame

# Syllables for each synthetic test language.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni",
    "bb": "sch ung ber ei ach ö ü",
    "cc": "eau oi ou é ç tre eux",
    "dd": "ción ado rr ll ñ os ez",
    "ee": "ов ски пра да не ли",
    "ff": "th wh ing ed ly ough",
    "gg": "日 本 語 の は です",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r",
    "x",
    "\x00",
    "ǅ ß İ ſ K",
    "😀 é\u0301\u200b 漢字 \U0010ffff",
]


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language].split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Return the text with randomly chosen words replaced by newly generated ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng, 3).replace(" ", "")
    return " ".join(words)


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using set unions."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow|ExistingRDD", plan))
