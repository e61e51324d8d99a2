"""Small synthetic texts and tables that cover edge cases for the corpus tests."""

from __future__ import annotations

import os
import random
import unicodedata

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastefit.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

# Each synthetic language's function words, and the syllables used to build its content words.
LANGUAGES = {
    "aa": ("the of and to in is", "th er on an re he in ed nd ha"),
    "bb": ("der die und von zu mit", "sch ung ä keit pf ö tz ge ich ver"),
    "cc": ("и в не на что он", "ст но то ен ов ни ра во ко ль"),
}

# Column names that the operators use for intermediate values or output.
CONFLICTING_COLUMN_NAMES = """
    row key size cell digit range first_slot label statistics fingerprint bucket component_id id
    digest copies pool salt _salt start ids in_target block payload content verdict score dimensions
    key_high key_low set_id shingles term n item shard line postings divisor
""".split()


def generate_prose(n_words, lang="aa", seed=0):
    """Generate sentences in a synthetic language; about a third of the words are function words."""
    rng, (function_words, syllables) = random.Random(seed), map(
        str.split, LANGUAGES[lang]
    )
    words = []
    for position in range(n_words):
        content_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(function_words) if rng.random() < 0.35 else content_word
        word = word.capitalize() if position % 12 == 0 else word
        words.append(word + {11: ". ", 23: ".\n"}.get(position % 24, " "))
    return "".join(words).strip()


def generate_corrupted_text(corruption_type, n_words, seed=0):
    """Generate prose with one of four types of corruption."""
    words = generate_prose(n_words, seed=seed).split()
    return (
        " ".join(word + "###" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[: n_words // 20 + 1] for _ in range(20)),
    )[corruption_type % 4]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  words",
    "line\r\n\nline\r\nline\n \n \nline",
    "no break wide\x1cspace\x85 \x00",
    "ÉCOLE İstanbul ΣΟΦΟΣ é 日本語 😀 #*$%&|<>",
    "it's <|endoftext|>'ll 12½</w>",
    "1234 5678 !!!",
    "a" * 3000,
    "a b c d e f g h " * 40,
    generate_prose(60_000, seed=99),
]


def make_edge_case_rows():
    """Build rows with edge-case texts, duplicate texts, duplicate rows, a reused ID and null IDs."""
    rows = [(doc_id, text, "aa") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1000)]
    rows += [
        (doc_id, generate_prose(80, seed=7), None)
        for doc_id in (-(2**63), -5, 2**63 - 1)
    ]
    rows += [(2000, generate_prose(90, seed=8), "aa")] * 3 + [
        (2000, generate_prose(70, seed=9), "aa")
    ]
    return rows + [(None, generate_prose(50, seed=10), "aa"), (None, None, None)]


def make_clean_rows(count, first_id=0):
    langs = [list(LANGUAGES)[index % 3] for index in range(count)]
    id_lang_pairs = enumerate(langs, first_id)
    return [
        (doc_id, generate_prose(40 + doc_id * 37 % 300, lang, 100 + doc_id), lang)
        for doc_id, lang in id_lang_pairs
    ]


def reference_char_class_counts(text):
    """Count the characters in each class.

    The classes are, in order: lowercase, uppercase and caseless letters, digits, whitespace,
    clause punctuation (``.,;:``), other punctuation, markup and everything else.
    """
    counts = [0] * 9
    for character in text:
        chars_by_class = {4: " \t\n\v\f\r", 5: ".,;:", 7: "#*$%&|<>"}
        categories_by_class = {
            0: "Ll",
            1: ("Lu", "Lt"),
            2: ("L", "M"),
            3: "N",
            6: "P",
            8: "",
        }
        category = unicodedata.category(character)
        matching_classes = [
            index for index, chars in chars_by_class.items() if character in chars
        ]
        matching_classes += [
            index
            for index, prefixes in categories_by_class.items()
            if category.startswith(prefixes)
        ]
        counts[matching_classes[0]] += 1
    return counts


def with_conflicting_columns(table):
    return table.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.`name"]}
    )


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows, adding the conflicting columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_conflicting_columns(
        create_local_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def load_reference_tokenizer(file_name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))
