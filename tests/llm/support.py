"""Small test corpora and helpers. All text is synthetic."""

import random
import re
import string

from forecourt.sources.scratch import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key size count node root rank score kept lines doc pos col ids shard slot position"
    " n_tokens n_lines n_words rejected component_id _salt _id _range a.b"
).split()

SYLLABLES = {
    "north": "sk yr fjo ld ha gn ør vik".split(),
    "south": "ma ri lo ña te que so bi".split(),
    "east": "жи ва ко мир ст ну ля де".split(),
}

# Fragments that commonly expose tokenizer bugs.
EDGE_CASE_FRAGMENTS = [
    *"'''   \n\t\r\x0b\x0c\x1c\x85\xa0　stmdrvelSL12²aé.,!-=▁<|>İΣ中文😀́\x00�",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "<0x41>",
        "ll",
        "re",
        " the",
        "-" * 40,
        " " * 20,
    ),
]


def generate_text(rng, n_words, language="north"):
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    )


def perturb_text(rng, text, n_changes):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_texts(count):
    rng = random.Random(1)
    long_runs = ["a" * 5000, "b" + "a" * 3001, " " * 3000, "=" * 2000 + "x"]
    long_runs.append("".join(rng.choices("abcdefgh", k=5000)))
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(count)
    ]
    return ["", " ", *long_runs, *random_texts]


def make_edge_case_documents():
    """Null, empty, blank and very long texts; a repeated row, a repeated id and a null id."""
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "ÆØÅ Æ b",
        generate_text(rng, 80),
        generate_text(rng, 80),
    ]
    rows = list(enumerate([*texts, generate_text(rng, 60_000)], 9000))
    return [
        *rows,
        rows[5],
        (9006, generate_text(rng, 70)),
        (None, generate_text(rng, 60)),
    ]


def documents(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return (
        create_local_df(spark, rows, schema)
        .selectExpr("*", *extra_columns)
        .repartition(3)
    )


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def label_connected_components(keys, edges):
    """Label each node with the smallest non-null key in its connected component."""
    components = [{node} for node in range(len(keys))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[dst]:
                components[member] = components[src]
    return [
        min({keys[member] for member in component} - {None}, default=None)
        for component in components
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
