"""Erase customers' personal data from every layer, while their sales stay in all totals."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.json_values import (
    field, json_type, mark_wide_integers, parse_json_strict, payload_hash, text_value, unmark_wide_integers)
from strata.operators.dimensions import CUSTOMER
from strata.operators.silver import NESTED, OPTIONAL_TEXT, REQUIRED
from strata.plans.direct_job import ERROR_RECORDS, read_error_records
from strata.plans.store import BRONZE, SILVER_CLEAN, SILVER_REJECTED, GoldDraft, WarehouseStore
from strata.session import new_work_dir

#: Id and name of the member that all erased customers' sales pass to.
ERASED = "ERASED"
_ERASED_CUSTOMER = f'{{"customer_id":"{ERASED}","customer_name":"{ERASED}"}}'

# What the order rules read of a document.
_TOP_FIELDS = ("order_id", "sold_at", "quantity", "price", "discount", "tax")
_NESTED_FIELDS = ([f"$.{parent}.{name}" for name, parent in REQUIRED] + [path for _, path in OPTIONAL_TEXT]
                  + ["$.product.quantity_in_stock", "$.retailer.rating"])


def _holds_id(text: Column, ids: Sequence[str]) -> Column:
    return text.rlike("|".join(re.escape(i) for i in ids))


def _with_new_text(rows: DataFrame, name: str, ids: Sequence[str]) -> DataFrame:
    """Rows with ``new_text``: what is to replace the document in column ``name``, NULL if it can stay.

    An order of a listed customer gets the erased one, and loses all fields that the order
    rules don't read. A product, address or the like that isn't an object stays as it is.
    Text that isn't a JSON object but contains a listed id becomes empty.
    """
    text, order = F.col(name), F.col("_order")
    # most documents needn't be parsed; an id that is written with escapes can't be seen in the text
    suspect = _holds_id(text, ids) | text.contains("\\")
    parsed = rows.withColumn("_order", F.when(suspect, parse_json_strict(mark_wide_integers(text))))
    listed = text_value(field(order, "$.customer.customer_id")).isin(*ids)
    told = parsed.withColumns({"_is_object": F.coalesce(json_type(order) == "object", F.lit(False)), "_order": F.when(listed, order),
                               **{f"_{parent}": F.when(listed, field(order, f"$.{parent}")) for parent in NESTED}})
    parts = {field_name: field(order, f"$.{field_name}") for field_name in _TOP_FIELDS}
    for parent in NESTED:
        value = F.col(f"_{parent}")
        names = sorted(path.split(".")[2] for path in _NESTED_FIELDS if path.startswith(f"$.{parent}."))
        kept = F.to_json(F.struct(*[field(value, f"$.{n}").alias(n) for n in names]))
        parts[parent] = F.when(json_type(value) == "object", F.try_parse_json(kept)).otherwise(value)
    parts["customer"] = F.parse_json(F.lit(_ERASED_CUSTOMER))
    written = F.to_json(F.struct(*[parts[n].alias(n) for n in sorted(parts)]))
    new = F.when(order.isNotNull(), unmark_wide_integers(written)).when(~F.col("_is_object") & _holds_id(text, ids), F.lit(""))
    return told.select(*rows.columns, new.alias("new_text"))


def erase_documents(docs: DataFrame, ids: Sequence[str], name: str = "payload") -> DataFrame:
    """Documents without the listed customers' data; other documents stay as they are."""
    ids = [i for i in ids if i]
    if not ids:
        return docs
    new = _with_new_text(docs, name, ids)
    return new.withColumn(name, F.coalesce("new_text", name)).select(*docs.columns)


def erase_customers(store: WarehouseStore, customer_ids: Sequence[str], when: dt.datetime) -> list[str]:
    """Erase the customers with the listed ids, compared exactly, from every table of the warehouse.

    Their sales pass to one shared member, and their own members go. Bronze payloads are
    changed as in ``erase_documents`` and get new hashes, which accepted Silver rows take
    over. Earlier star schema versions that hold one of the customers are removed. Ids that
    nobody has change nothing.

    Returns folders of removed versions that other sessions wrote. Delete them to finish the
    request, and erase the landing collection and the tables of the seed, which the warehouse
    doesn't own. A request that failed can be repeated.
    """
    ids = [i for i in customer_ids if i]
    if not ids:
        return []
    path = new_work_dir(store.spark, "erased")
    # written before it is filtered, or each field's expression would be repeated in the filter
    _with_new_text(store.read_layer(BRONZE).select("batch_id", "bronze_id", "payload"), "payload", ids).drop("payload").write.parquet(path)
    new_texts = store.spark.read.parquet(path).where("new_text IS NOT NULL")
    listed = F.col("customer_id").isin(*ids)
    erased = {"customer_id": F.lit(ERASED), "customer_name": F.lit(ERASED), "customer_phone_number": F.lit(None),
              "customer_email": F.lit(None), "customer_membership": F.lit(None)}

    def with_new(rows: DataFrame) -> DataFrame:
        return rows.join(new_texts, ["batch_id", "bronze_id"], "left")

    new_hash = F.coalesce(payload_hash(F.col("new_text")), "payload_hash")
    holds_id = _holds_id(F.col("order_id"), ids)
    # Bronze comes last: until then it tells a repeated request what is left to do
    _replace(store, SILVER_CLEAN, store.read_layer(SILVER_CLEAN), "batch_id", listed, lambda rows: with_new(rows).withColumns(
        {name: F.when(listed, value).otherwise(F.col(name)) for name, value in erased.items()} | {"payload_hash": new_hash}))
    _replace(store, SILVER_REJECTED, store.read_layer(SILVER_REJECTED), "batch_id", holds_id,
             lambda rows: rows.withColumn("order_id", F.when(~holds_id, F.col("order_id"))))
    _replace(store, ERROR_RECORDS, read_error_records(store), "job_id", _holds_id(F.col("record_data"), ids),
             lambda rows: erase_documents(rows, ids, "record_data"))
    changed_batches = [r[0] for r in new_texts.select("batch_id").distinct().collect()]
    _replace(store, BRONZE, store.read_layer(BRONZE), "batch_id", F.col("batch_id").isin(changed_batches),
             lambda rows: with_new(rows).withColumns({"payload": F.coalesce("new_text", "payload"), "payload_hash": new_hash}))

    def has_listed(members: DataFrame) -> bool:
        return not members.where(F.col("customer_id").isin(*ids)).isEmpty()

    if has_listed(store.current_gold()["dim_customer"]):
        store.update_gold(lambda draft: _pass_sales_on(draft, ids), None, when)
    holding = {v.version for v in store.gold_versions() if not v.removed and has_listed(store.gold_tables(v)["dim_customer"])}
    return store.remove_versions(lambda v: v.version in holding, when)


def _replace(store: WarehouseStore, table: str, rows: DataFrame, key: str, hit: Column,
             change: Callable[[DataFrame], DataFrame]) -> None:
    """Rewrite the partitions of a table that have rows to change."""
    for (part,) in rows.where(hit).select(key).distinct().collect():
        store.replace_partition(table, f"{key}={part}", change(rows.where(F.col(key) == part)).select(*rows.columns))


def _pass_sales_on(draft: GoldDraft, ids: Sequence[str]) -> None:
    """Write a star schema in which the listed customers' sales belong to the erased member."""
    members, facts = draft.stored[CUSTOMER.table], draft.stored["fact_sales"]
    listed = F.col("customer_id").isin(*ids)
    known, highest = members.agg(F.max(F.when(F.col("customer_id") == ERASED, F.col("customer_key"))), F.max("customer_key")).first()
    shared = known or highest + 1
    kept = members.where(~listed)
    if known is None:
        new = schemas.literal_rows(draft.store.spark, [{"customer_key": shared, "customer_id": ERASED, "customer_name": ERASED}],
                                   schemas.STORED_TABLES[CUSTOMER.table])
        kept = kept.unionByName(new)
    # at most one key for each id of the request
    gone = F.broadcast(members.where(listed).select("customer_key", F.lit(shared).cast("long").alias("shared_key")))
    touched = draft.facts_to_replace(facts.join(gone, "customer_key", "left_semi"))
    draft.write_facts(touched.join(gone, "customer_key", "left").withColumn("customer_key", F.coalesce("shared_key", "customer_key")))
    draft.keep_dimensions({CUSTOMER.table: kept})
