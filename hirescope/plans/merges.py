"""Upsert a batch into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hirescope.operators.merge import find_changed_rows, find_new_rows, upsert
from hirescope.scale.lookup import Lookup
from hirescope.sources.table import Table


def upsert_into(
    table: Table,
    batch: DataFrame | Lookup,
    keys: Sequence[str],
    idempotency_key: str | None = None,
    *,
    null_safe: bool = False,
) -> None:
    """Apply ``hirescope.operators.merge.upsert`` to ``table``, unless ``idempotency_key`` is already committed.

    A batch that changes no existing rows only appends its new rows, if any. Otherwise the table is rewritten.
    Existing rows are not shuffled if the batch can be broadcast; for larger batches, only potential key matches are.
    """
    if table.has(idempotency_key):
        return
    if not table.exists():
        batch_df = batch.frame if isinstance(batch, Lookup) else batch
        table.overwrite(
            batch_df.select(*(table.schema or batch_df.schema).names), idempotency_key
        )
        return
    target, batch = table.read(), Lookup.of(batch)
    if not find_changed_rows(target, batch, keys, null_safe=null_safe).isEmpty():
        table.overwrite(
            upsert(target, batch, keys, null_safe=null_safe), idempotency_key
        )
    elif (
        inserts := Lookup.of(find_new_rows(target, batch, keys, null_safe=null_safe))
    ).row_count:
        table.append(inserts.frame, idempotency_key)
    else:
        table.acknowledge(idempotency_key)
