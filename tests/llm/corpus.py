"""Synthetic test documents and reference implementations of the operators."""

import random
import re
import string

import numpy as np
from tokenizers import Tokenizer

from fairrent.runtime import create_local_df

DOCUMENT_TYPES = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}
# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id row key group count size score kept spans ids length offset payload a.b".split()
)
SYLLABLES = {
    "aa": "ka lo mi ra tu ne pa si wo la ki ma".split(),
    "bb": "sch ung ber ein ich zer ört pfl äng keit".split(),
    "cc": "да ни ко ра ве сто ли му же пре".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One\xa0two  THREE  \x85 four \x1c five \n\n six ",
    "É é 南向き \U0001f686 \x00 it's <|endoftext|> 12345",
    "123 456 ... ###",
    "x" * 3_000,
    "again and again\n" * 15_000,
]


def prose(seed, words=120, lang="aa"):
    """Generate seeded random text in one of three synthetic languages."""
    rng = random.Random(seed)
    generated_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(word + rng.choice("         \n") for word in generated_words).strip()


def replace_random_words(text, num_replacements, seed):
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows):
    """Build a documents DataFrame with conflicting extra columns, coalesced to three partitions.

    Each row is a dict or a plain text. Plain texts use their zero-based index as `doc_id`.
    """
    rows = [
        r if isinstance(r, dict) else {"doc_id": n, "text": r}
        for n, r in enumerate(rows)
    ]
    extra_cols = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "string")
    return create_local_df(
        spark, [extra_cols | row for row in rows], DOCUMENT_TYPES | extra_cols
    ).coalesce(3)


def make_edge_case_rows(first_id=1000):
    """Return one row per edge-case text, a duplicated row and a row with a null ID."""
    rows = [
        {"doc_id": first_id + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate = {
        "doc_id": first_id + 50,
        "text": prose("twice"),
        "lang": "aa",
        "source": "twice",
    }
    return [*rows, duplicate, duplicate, {"doc_id": None, "text": prose("nameless")}]


def words_of(text, lower=False):
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def make_reference_encoder(vocabulary, eos_id):
    """Return a function that encodes a full text in one tokenizer call and appends `eos_id`."""
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_connected_components(node_ids, edges):
    """Map each node ID to the minimum ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
