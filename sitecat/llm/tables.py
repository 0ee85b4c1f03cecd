"""Schema definitions for the corpus tables."""

from sitecat.sources.schemas import INT, LONG, TEXT, TableSpec, build_schema

DOCUMENTS = TableSpec(
    "documents",
    build_schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
    required=("doc_id", "text"),
    holds_documents=True,
)
LABELS = TableSpec(
    "labels", build_schema(doc_id=LONG, quality=INT, toxic=INT), required=("doc_id",)
)
PAGES = TableSpec(
    "pages",
    build_schema(page_id=LONG, url=TEXT, html=TEXT),
    required=("page_id", "url"),
)
BENCHMARK = TableSpec(
    "benchmark", build_schema(item_id=LONG, text=TEXT), required=("item_id", "text")
)
