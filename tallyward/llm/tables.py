"""Names and schemas of the corpus tables in an input folder."""

from tallyward.sources.specs import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = TableSpec("benchmark", {"item_id": "bigint", "text": "string"})
EMBEDDINGS = TableSpec("embeddings", {"vec_id": "bigint", "embedding": "array<float>"})
PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string", "html": "string"})
