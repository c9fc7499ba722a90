"""Prepare a text corpus for language-model training: filter, deduplicate, mix, shard and tokenise.

Operators take a DataFrame of documents with an integer ``doc_id``, a ``text`` and, where documented, a
``source``. They all follow these rules:

- All columns are nullable. Null text is treated as empty, and a null source is treated as a separate source.
- Ids need not be unique. Rows are identified by the composite key of id and text.
- Empty input produces an empty result with the usual schema.
- Extra columns are passed through regardless of name. An output column overwrites an input column of the same name.
- Texts are never truncated, and results do not depend on row order or partitioning.
"""

from hirelens.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
