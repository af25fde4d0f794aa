"""Small, seeded input tables made up mostly of edge cases.

All texts, names and files here are synthetic, and many are deliberately malformed.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from tests.support import BASE_TIMESTAMP

LEXICON = [
    ("good", 0.7, 0.6, 1.0, False),
    ("fine", 0.1, 0.35, 1.0, False),
    ("naïve", -0.3, 0.9, 1.0, False),
    ("bad", -0.7, 0.65, 1.0, False),
    ("awful", -1.0, 1.0, 1.0, False),
    ("plain", 0.0, 0.15, 1.0, False),
    ("ok", 0.2, 0.5, 1.0, False),
    ("k", 0.3, 0.1, 1.0, False),
    ("never", -0.1, 0.2, 1.5, True),
    ("very", 0.2, 0.3, 1.3, True),
    ("so", 0.0, 0.0, 2.0, True),
    ("barely", 0.05, 0.1, 0.4, True),
    ("well made", 0.8, 0.65, 1.0, False),
]

WORDS = [word for word, *_ in LEXICON] + (
    "good bad awful very not not no a x to it the that isn't don’t cat cats boxes mice glass glasses wolves "
    "axes men news dies Ünï ΔΑΘΟ жук chat chien GOOD Bad soooo 𝒜𝒜𝒜b"
).split()
NOISE_TOKENS = (
    "RT R1T R#T R'T START 𝒜RT RTRT @fan_1 a@b.example #Tag #Ünï ## 24x7 ٣ x² a/b/c a_b_c a1/2b _ / ! ... 😀 e\u0301 "
    '\u200b " http:// https://example.com/good/news ht1tp://x.example HTTP://X <b> , \\'
).split(" ")
SPACES = [" "] * 24 + [
    "",
    "  ",
    "\t",
    " \t",
    "\n",
    "\r",
    "\r\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2028",
    "\u3000",
]
DATASETS = ["shop"] * 6 + ["a/b %41+=é"] * 5 + ["007", "", "Shop", "unlisted"]
HOT_TEXT = "RT @fan: not very good #again"
BEFORE_EPOCH = datetime(1969, 12, 31, 23, tzinfo=UTC)
NOUNS = "cat box mouse glass glasses wolf ax axe axis man men new dy die it".split()


def noisy_text(rng, length=12):
    tokens = [
        rng.choice(WORDS if rng.random() < 0.75 else NOISE_TOKENS)
        for _ in range(rng.randint(0, length))
    ]
    if rng.random() < 0.2:
        tokens.insert(
            rng.randint(0, len(tokens)),
            rng.choice(["ice creams", "ice cream", "ha ha ha"]),
        )
    return rng.choice(SPACES[20:]) + "".join(
        token + rng.choice(SPACES) for token in tokens
    )


def _posts(rng):
    edge_cases = [
        None,
        "",
        " ",
        "!!!",
        "body",
        "Body",
        "good!",
        "good?",
        " ".join(rng.choices(WORDS, k=6000)),
        "y" * 900,
    ]
    rows = []
    for post_id in rng.sample(range(-20, 5000), 2100):
        text = (
            HOT_TEXT
            if rng.random() < 1 / 3
            else rng.choice(edge_cases) if rng.random() < 0.05 else noisy_text(rng)
        )
        received_at = BASE_TIMESTAMP + timedelta(minutes=rng.randrange(56 * 24 * 60))
        posted_at = rng.choice(
            [received_at] * 8 + [None, received_at - timedelta(days=6), BEFORE_EPOCH]
        )
        rows.append(
            (
                post_id,
                rng.choice(DATASETS),
                text,
                rng.choice(["en", "fr", "fr", "el", None]),
                posted_at,
                received_at,
            )
        )
    rows.append((9001, "early", "good", None, BASE_TIMESTAMP, BASE_TIMESTAMP))
    rows.append(
        (9002, "only nulls", None, None, None, BASE_TIMESTAMP + timedelta(days=60))
    )
    return rows + rng.sample(rows, 150)


def _csv_file(rng, n_records):
    header = rng.choice([["text"], ["body", "stars"], ["", "a", "b"], ["x,y"]])
    rows = [header]
    for _ in range(n_records):
        text = rng.choice([noisy_text(rng)] * 12 + ["", header[0], HOT_TEXT])
        rows.append([text, *rng.choices(["1", "", 'say "hi"'], k=rng.randint(0, 3))])
    content = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        content, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])
    ).writerows(rows)
    return rng.choice(["", "\ufeff"]) + content.getvalue()


def _csv_files(rng):
    files = [
        (rng.choice(DATASETS), _csv_file(rng, rng.randint(0, 90))) for _ in range(26)
    ]
    files += [
        ("broken", content)
        for content in (
            None,
            "",
            "\ufeff",
            "\n\r\n",
            "text",
            'text\n"open',
            'text\nst"ray',
        )
    ]
    files += [("007", "text\nends in a return\r"), ("007", '""\n""\n \n,'), files[0]]
    return [
        (i, dataset, "export.csv", BASE_TIMESTAMP + timedelta(hours=i % 7), body)
        for i, (dataset, body) in enumerate(files)
    ]


def _lexicon_edits(rng):
    words = [
        "good",
        " Bad ",
        "cat",
        "GLASS",
        "very",
        "x",
        "absent",
        "fine",
        "ok",
        "two words",
        "so-so",
        "",
        None,
    ]
    scores = [0.0, 0.25, 0.5, 1.0] * 5 + [-0.5, 1.5, None, float("nan"), float("inf")]
    operations = ["put"] * 6 + ["remove", "remove", "PUT", None]
    rows = [
        (
            edit_id,
            rng.choice(words),
            rng.choice(operations),
            *rng.choices(scores, k=3),
            rng.choice([True, False, False, None]),
            BASE_TIMESTAMP + timedelta(days=rng.randrange(3)),
        )
        for edit_id in range(90)
    ]
    return rows + rows[:10]


def build_edge_case_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    posts = _posts(rng)
    labels = ["positive", "negative", "neutral"] * 3 + [
        " Positive ",
        "NEGATIVE",
        "unsure",
        "10",
        "2",
        " ",
        "",
        None,
    ]
    labelled_ids = [row[0] for row in posts[:700]] + [-999]
    samples = [
        (rng.choice(["en", "en", "fr", "EN", "und", None]), noisy_text(rng, 5))
        for _ in range(260)
    ]
    samples += [
        ("twin a", "zzz"),
        ("twin b", "zzz"),
        ("blank", "!!"),
        ("en", None),
        ("long", "y" * 700),
    ]
    return {
        "posts": posts + [(9003, "007", "zzz", None, None, BASE_TIMESTAMP)],
        "csv_files": _csv_files(rng),
        "post_labels": [
            (
                i,
                rng.choice(labelled_ids),
                rng.randrange(3),
                rng.choice(labels),
                BASE_TIMESTAMP + timedelta(days=rng.randrange(2)),
            )
            for i in range(1500)
        ],
        "language_samples": [(i, lang, text) for i, (lang, text) in enumerate(samples)],
        "documents": [
            (i, text, lang, "web") for i, (lang, text) in enumerate(samples * 2)
        ],
        "datasets": [
            ("shop", "body", "review"),
            ("007", None, "comment"),
            ("", "", "review"),
            ("idle", "text", "comment"),
        ],
        "sentiment_lexicon": LEXICON,
        "lexicon_edits": _lexicon_edits(rng),
        "noun_lemmas": [(lemma,) for lemma in [*NOUNS, ""]],
        "lemma_exceptions": [
            ("mice", "mouse"),
            ("mice", "mouse"),
            ("axes", "axis"),
            ("axes", "axe"),
            ("news", "gone"),
            ("", "cat"),
            ("chien", ""),
        ],
        "glossary": [
            (1, "fr", "chat", None),
            (2, "fr", "chat", "Very good cat!"),
            (3, "fr", "chat", "talk"),
            (4, "fr", "chien", "chat"),
            (5, "el", "δαθο", "not"),
            (6, "en", "x", ""),
            (7, "en", "жук", "awful"),
            (8, "fr", "two words", "bad"),
        ],
        "custom_stop_words": [
            ("shop", " GOOD "),
            ("shop", "good"),
            ("shop", "cat"),
            ("shop", None),
            ("idle", "bad"),
        ],
    }
