"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

from plumbline.sources.tables import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "digest",
        "salt",
        "_salt",
        "_hot",
        "content",
        "rank",
        "carried",
        "listed",
        "size",
        "n",
    ),
    *(
        "part",
        "chunk",
        "score",
        "kept",
        "component_id",
        "n_tokens",
        "cluster",
        "span",
        "words",
    ),
    *("host", "path", "license", "count", "a.b"),
)


def table(spark, rows, schema, partitions=3):
    """Create a repartitioned DataFrame with an extra column for each conflicting name."""
    extra_ddl = "".join(f", `{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    padded_rows = [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]
    return create_small_df(spark, padded_rows, schema + extra_ddl).repartition(
        partitions
    )


def documents(spark, rows, partitions=3):
    return table(spark, rows, "doc_id long, text string", partitions)


def vocabulary(size, alphabet=string.ascii_lowercase, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(size)]


def apply_random_edits(items, n_edits, rng, alphabet):
    """Return ``items`` as a list with ``n_edits`` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(n_edits):
        index, (n_deleted, n_inserted) = rng.randrange(len(items)), rng.choice(
            _EDIT_OPERATIONS
        )
        items[index : index + n_deleted] = rng.choices(alphabet, k=n_inserted)
    return items


def to_sorted_tuples(rows):
    """Convert rows to tuples and sort them with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def ascii_words(text):
    return (text or "").encode().lower().split()


_EDIT_OPERATIONS = ((0, 1), (1, 0), (1, 1))
