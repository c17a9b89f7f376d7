"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
import re
import string

from pyspark.sql.functions import lit

from linguapath.llm.frames import WORD_PATTERN

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
# AQE would otherwise coalesce small test inputs into a single partition.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text):
    return re.findall(WORD_PATTERN, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def generate_text(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def add_conflicting_columns(df, value, *names):
    """Add constant columns to ``df`` whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(names, lit(value)))


def uses_python_workers(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
