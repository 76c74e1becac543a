"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th er an in ed ing st ou ly wh".split(),
    "de": "sch ung ge ver ein lich tz ü ach keit".split(),
    "fr": "eau oi é que ment è ier aux ç elle".split(),
    "el": "κα λο μη τη σου πι ρα νε θε ως".split(),
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc",
    "key",
    "row",
    "count",
    "fingerprint",
    "kept",
    "lot",
    "block",
    "_row",
    "a.b",
]


def generate_text(rng, lang, n_words):
    """Generate sentences from Zipf-distributed syllables to mimic natural word frequencies."""
    syllables, words = SYLLABLES[lang], []
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    for position in range(n_words):
        word = "".join(rng.choices(syllables, weights, k=rng.choice([1, 1, 2, 3, 4])))
        word = word.capitalize() if position % 12 == 0 else word
        words.append(word + "." * (position % 12 == 11))
    return " ".join(words)


def clean_rows(count, langs=("en", "de", "fr"), n_words=120, seed=0, first_id=0):
    rng = random.Random(seed)
    return [
        (
            first_id + n,
            generate_text(rng, lang := langs[n % len(langs)], n_words),
            lang,
            f"src{n % 20}",
        )
        for n in range(count)
    ]


def edge_case_rows(first_id=9000):
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows and ids."""
    rng = random.Random(1)
    duplicate_row = (first_id + 8, generate_text(rng, "en", 90), "en", "src1")
    return [
        (first_id, None, "en", "src1"),
        (first_id + 1, "", "en", "src1"),
        (first_id + 2, " \t\n\r\x0b\x0c ", "de", "src2"),
        (first_id + 3, "th", "en", "src3"),
        (first_id + 4, "12 345 😀   \x00", "fr", "src3"),
        (first_id + 5, generate_text(rng, "de", 30_000), "de", "src4"),
        (first_id + 6, generate_text(rng, "fr", 80), None, "src5"),
        (first_id + 7, generate_text(rng, "fr", 80), "fr", None),
        duplicate_row,
        duplicate_row,
        (first_id + 8, generate_text(rng, "en", 70), "en", "src1"),
        (None, generate_text(rng, "de", 75), "de", "src6"),
        (None, None, None, None),
    ]


def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(docs):
    """Add columns with conflicting names, plus a map column that Spark cannot hash or compare."""
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return docs.selectExpr("*", *extra_columns, "map('seen', 1) AS notes")


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def table_rows(dataset, table_name, *columns):
    """Return the selected columns of a generated dataset's table as tuples."""
    return [
        tuple(row[column] for column in columns) for row in dataset.table(table_name)
    ]


def document_rows(dataset):
    return table_rows(dataset, "documents", "doc_id", "text", "lang", "source")
