"""Validate all fetched documents in a single job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.operators.unions import union_with_source
from furlong.plans.fetches import failed_fetches
from furlong.session import pin
from furlong.sources.documents import (
    DocumentKind,
    validate_and_deduplicate,
    get_rejected_documents,
)
from furlong.sources.workspace import Workspace


def quarantine_documents(
    documents: Mapping[DocumentKind, DataFrame], workspace: Workspace
) -> DataFrame:
    """Quarantine invalid documents and return them, flagging those recovered by another fetch."""
    validated_by_source = {
        kind.table: validate_and_deduplicate(docs, kind, with_items=False)
        for kind, docs in documents.items()
    }
    validated_df = pin(union_with_source(validated_by_source, "source"))
    workspace.quarantine.add(
        *[
            get_rejected_documents(
                validated_df.filter(F.col("source") == kind.table), kind
            )
            for kind in documents
        ]
    )
    return failed_fetches(validated_df)
