"""Helpers for building small synthetic corpora."""

import random
import re
from functools import cache

from tokenizers import Tokenizer

from hertzline.llm.queries import TOKENIZER_FILE
from hertzline.llm.tokens import read_tokenizer
from hertzline.schemas import LONG, STRING, build_schema
from tests.support import make_df

DOCUMENT_SCHEMA = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)

SYLLABLES = {
    "aa": "ka ti mo ru sa ne lo pi wa ku".split(),
    "bb": "schö ber ung ein zü ach keit gen pf ers".split(),
    "cc": "é eau ment qui le oi ça eux tre vi".split(),
}


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(words, seed, lang="aa"):
    """Generate the given number of random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words)
    )


def replace_words(text, num_edits, seed):
    """Replace `num_edits` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_document(doc_id, text, lang="aa", source="web"):
    """Build a document row matching DOCUMENT_SCHEMA."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def documents(spark, rows):
    """Build a documents DataFrame from row dicts or texts, using a text's index as its doc_id."""
    rows = [
        row if isinstance(row, dict) else make_document(n, row)
        for n, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def edge_case_rows():
    """Return rows covering nulls in every column, blank and long texts, ties and duplicates."""
    return [
        make_document(1, generate_text(80, 1)),
        make_document(1, generate_text(80, 1)),
        make_document(1, generate_text(70, 2, "bb"), "bb"),
        make_document(2, None),
        make_document(3, ""),
        make_document(4, " \t\r\n"),
        make_document(None, generate_text(90, 3), None, None),
        make_document(None, None, None, None),
        make_document(-5, generate_text(80, 1), source=""),
        make_document(2**62, generate_text(200_000, 4, "cc"), "cc", "books"),
        make_document(7, "İß 😀 é \x00 a b 漢字" + "x" * 5000, source=None),
    ]


@cache
def _tokenizer(name):
    return Tokenizer.from_str(read_tokenizer(name))


def token_ids(text, end_id, name=TOKENIZER_FILE):
    """Return reference token IDs: encode the whole text with `tokenizers` and append `end_id`."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
