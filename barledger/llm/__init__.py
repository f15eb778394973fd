"""Text corpus preparation for language model training: filter, deduplicate, mix, pack, search.

Documents have `doc_id` and `text` columns; embeddings have `vec_id` and `embedding`. Operators that
add columns overwrite those with the same name and preserve the rest. `queries` applies each
operator to a folder of tables. The rest of the library does not depend on this package.
"""
