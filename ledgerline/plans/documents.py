"""The document library: classification, registration, visibility and filing rules.

Principals are few and documents many, so visibility is never a join of
principals with documents: a single principal's role is a scalar subquery
that filters the library, and the access matrix multiplies per-principal
flags with two library-wide counts, each a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.functions import columns as C
from ledgerline.sources.tables import SCHEMAS, Books


def effective_roles(books: Books) -> DataFrame:
    """id and role of every profile; the role is null when the profile is inactive."""
    p = books.profiles
    return p.select("id", F.when(F.col("active") == F.lit(True), F.col("role")).alias("role"))


def role_of(books: Books, principal: str | None) -> Column:
    """The effective role of one principal as a scalar subquery (null: no role).

    With ``principal=None`` the first active admin by id is used, which is
    what an unattended run of a library job acts as.
    """
    roles = effective_roles(books)
    if principal is None:
        return roles.filter(F.col("role") == "admin").agg(F.min("role")).scalar()
    return roles.filter(F.col("id") == principal).agg(F.max("role")).scalar()


def visible(sensitivity: Column, role: Column) -> Column:
    """Row policy of the library: internal to any role, restricted to managers and admins."""
    return F.coalesce(((sensitivity == "internal") & role.isNotNull())
                      | ((sensitivity == "restricted") & role.isin(*codes.MANAGER_ROLES)),
                      F.lit(False))


def classify_file_names(books: Books) -> DataFrame:
    """The category guessed from each uploaded file name by the ordered keyword rules."""
    u = books.uploads
    return u.select("batch_id", "file_index", "file_name",
                    C.guess_category("file_name").alias("guess"))


def _uuid_from(*parts: Column) -> Column:
    """A uuid-shaped id derived from the given values, stable across reruns."""
    h = F.md5(F.concat_ws("\u0001", *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _upload_rows(books: Books) -> DataFrame:
    """Upload rows with batch-level facts: file count, first file's guess, uploader's role."""
    u = books.uploads
    batch = (u.groupBy(F.col("batch_id").alias("_b"))
             .agg(F.count(F.lit(1)).alias("_files"),
                  F.min_by(C.guess_category("file_name"), "file_index").alias("_first_guess"),
                  F.min_by("category_input", F.when(F.col("category_input").isNotNull(), F.col("file_index")))
                  .alias("_batch_category")))
    roles = effective_roles(books).select(F.col("id").alias("_pid"), F.col("role").alias("_role"))
    return (u.join(batch, u["batch_id"] == batch["_b"], "inner")
             .join(roles, u["uploaded_by"] == roles["_pid"], "left"))


def register_documents(books: Books) -> tuple[DataFrame, DataFrame]:
    """Turn upload batches into library rows; returns (new rows, refused files with reason).

    A file is refused when it exceeds the size cap or its uploader is not an
    active manager or admin. The category of the batch (typed, else guessed
    from its first file) applies to every file of the batch.
    """
    u = _upload_rows(books)
    too_big = F.col("size_bytes") > codes.MAX_FILE_BYTES
    not_manager = ~F.coalesce(F.col("_role").isin(*codes.MANAGER_ROLES), F.lit(False))
    refused = (u.filter(too_big | not_manager)
               .select("batch_id", "file_index", "file_name", "uploaded_by", "size_bytes",
                       F.when(too_big, F.lit("too_large")).otherwise(F.lit("not_manager")).alias("reason")))
    ok = u.filter(~too_big & ~not_manager)
    category = F.coalesce(F.col("_batch_category"), F.col("_first_guess"))
    sensitivity = C.sensitivity_of(category)
    many = F.concat(F.coalesce(F.col("title_input"), F.concat(F.col("_files").cast("string"), F.lit(" files"))),
                    F.lit(" — "), F.col("file_name"))
    title = F.when(F.col("_files") == 1,
                   F.coalesce(F.col("title_input"), C.strip_extension("file_name"))).otherwise(many)
    stamp = F.unix_millis(F.col("uploaded_at")).cast("string")
    path = F.concat(sensitivity, F.lit("/"), stamp, F.lit("-"), F.col("batch_id"), F.lit("-"),
                    F.col("file_index").cast("string"), F.lit("_"), C.safe_file_name("file_name"))
    rows = ok.select(
        "batch_id", "file_index",
        _uuid_from(F.lit("document"), F.col("batch_id"), F.col("file_index").cast("string")).alias("id"),
        title.alias("title"), category.alias("category"), sensitivity.alias("sensitivity"),
        "tour_id", "period", "notes", path.alias("storage_path"), "file_name",
        C.empty_to_null("mime_type").alias("mime_type"), "size_bytes", "uploaded_by",
        F.col("uploaded_at").alias("created_at"))
    return rows, refused


def batch_file_lists(books: Books) -> DataFrame:
    """Per upload batch: its files as 'name (x.xx MB), ...' in file order, and the file count.

    Batches hold a handful of files, so the list of one batch is gathered
    into one row; the gathering is a partial aggregate per batch.
    """
    u = books.uploads
    item = F.struct(F.col("file_index"),
                    F.concat(F.col("file_name"), F.lit(" ("), C.megabytes_text("size_bytes"), F.lit(")")).alias("t"))
    return (u.groupBy("batch_id")
             .agg(F.array_sort(F.collect_list(item)).alias("_items"), F.count(F.lit(1)).alias("files"))
             .select("batch_id", F.array_join(F.transform("_items", lambda x: x["t"]), ", ").alias("files_text"),
                     "files"))


def library_rows(registered: DataFrame) -> DataFrame:
    """Registered uploads in the column layout of the document table."""
    return registered.select(*SCHEMAS["fin_documents"].fieldNames())


def document_list(books: Books, principal: str | None = None, category: str | None = None,
                  q: str = "") -> DataFrame:
    """The library as one principal may see it, filtered, newest first."""
    d = books.documents
    d = d.filter(visible(F.col("sensitivity"), role_of(books, principal)))
    if category is not None:
        d = d.filter(F.col("category") == category)
    d = d.filter(C.text_match(q, ["title", "period", "notes", "file_name"]))
    return d.orderBy(F.col("created_at").desc_nulls_first(), F.col("id").asc())


def access_matrix(books: Books) -> DataFrame:
    """For every principal: its role flags and how many documents of each tier it may read."""
    d = books.documents
    internal = d.agg(F.count_if(F.col("sensitivity") == "internal")).scalar()
    restricted = d.agg(F.count_if(F.col("sensitivity") == "restricted")).scalar()
    r = effective_roles(books)
    is_staff = F.coalesce(F.col("role").isin(*codes.STAFF_ROLES), F.lit(False))
    is_manager = F.coalesce(F.col("role").isin(*codes.MANAGER_ROLES), F.lit(False))
    return r.select(F.col("id").alias("principal"), "role", is_staff.alias("is_staff"),
                    is_manager.alias("is_manager"),
                    F.when(F.col("role").isNotNull(), internal).otherwise(F.lit(0)).cast("long").alias("internal_docs"),
                    F.when(is_manager, restricted).otherwise(F.lit(0)).cast("long").alias("restricted_docs"))


def policy_write_uploads(books: Books) -> DataFrame:
    """Every upload row with the uploader's role and whether the library may take it."""
    u = books.uploads
    roles = effective_roles(books).select(F.col("id").alias("_pid"), "role")
    j = u.join(roles, u["uploaded_by"] == roles["_pid"], "left")
    return j.select("batch_id", "file_index", "uploaded_by", "role",
                    F.coalesce(F.col("role").isin(*codes.MANAGER_ROLES), F.lit(False)).alias("allowed"))


def delete_documents(books: Books, principal: str | None = None,
                     ids: Iterable[str] | DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Delete chosen documents when the principal is an active manager or admin.

    ``ids`` is a DataFrame with an ``id`` column or a list of ids; by default
    the documents above the size cap. Returns (new library, storage paths of
    deleted rows). The ids are applied with an anti join, so any number of
    ids can be deleted at once.
    """
    d = books.documents
    if ids is None:
        chosen = d.filter(F.col("size_bytes") > codes.MAX_FILE_BYTES).select("id")
    elif isinstance(ids, DataFrame):
        chosen = ids.select("id")
    else:
        chosen = books.spark.createDataFrame([(i,) for i in ids], "id string")
    allowed = F.coalesce(role_of(books, principal).isin(*codes.MANAGER_ROLES), F.lit(False))
    chosen = chosen.filter(allowed).distinct()
    kept = d.join(chosen, "id", "left_anti")
    removed = d.join(chosen, "id", "left_semi").select("id", "storage_path")
    return kept.select(*d.columns), removed


def refile_documents(books: Books) -> DataFrame:
    """The documents to move to the restricted tier, with their old and new sensitivity and path.

    Well filed are restricted files below ``restricted/`` and internal ones below
    ``internal/`` that are no manifests. All others could be read by too many.
    Where two files would get the same path, the moved ones get a folder named
    after their id.
    """
    d = books.documents.select("id", "category", "sensitivity", "storage_path")
    restricted = F.col("storage_path").startswith("restricted/")
    well_filed = ((F.col("sensitivity") == "restricted") & restricted) | (
        ~(F.col("category") == "manifest") & (F.col("sensitivity") == "internal") & F.col("storage_path").startswith("internal/"))
    slash = F.instr("storage_path", "/")
    rest = F.when(slash > 0, F.substr("storage_path", slash + 1)).otherwise(F.col("storage_path"))
    moved = d.filter(~F.coalesce(well_filed, F.lit(False))).select(
        "id", F.col("sensitivity").alias("old_sensitivity"), F.col("storage_path").alias("old_path"),
        rest.alias("rest"), F.when(restricted, F.col("storage_path")).otherwise(F.concat(F.lit("restricted/"), rest)).alias("path"))
    new = moved.filter(~F.col("path").eqNullSafe(F.col("old_path"))).select("path")
    taken = (new.unionByName(d.select(F.col("storage_path").alias("path"))).groupBy("path")
             .agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    clash = F.col("n").isNotNull() & (F.col("path") != F.col("old_path"))
    return moved.join(taken, "path", "left").select(
        "id", "old_sensitivity", "old_path",
        F.when(clash, F.concat(F.lit("restricted/"), "id", F.lit("/"), "rest")).otherwise(F.col("path")).alias("new_path"))


def refiled_library(books: Books, moves: DataFrame) -> DataFrame:
    """The whole library after the moves."""
    d = books.documents
    new = moves.select(F.col("id").alias("moved_id"), "new_path")
    values = {"sensitivity": F.lit("restricted"), "storage_path": F.col("new_path")}
    return d.join(new, d["id"] == new["moved_id"], "left").select(*[
        F.when(F.col("moved_id").isNotNull(), values[c]).otherwise(d[c]).alias(c) if c in values else d[c] for c in d.columns])


REFILE_DOCUMENTS_SQL = """
WITH m AS (SELECT id, sensitivity, storage_path,
                  CASE WHEN contains(storage_path, '/') THEN substr(storage_path, instr(storage_path, '/') + 1)
                       ELSE storage_path END AS rest
           FROM fin_documents
           WHERE NOT (sensitivity = 'restricted' AND starts_with(storage_path, 'restricted/')
                      OR category <> 'manifest' AND sensitivity = 'internal' AND starts_with(storage_path, 'internal/'))),
c AS (SELECT *, CASE WHEN starts_with(storage_path, 'restricted/') THEN storage_path ELSE 'restricted/' || rest END AS path FROM m)
SELECT id, sensitivity AS old_sensitivity, storage_path AS old_path,
       CASE WHEN path <> storage_path AND (EXISTS (SELECT 1 FROM fin_documents d WHERE d.id <> c.id AND d.storage_path = c.path)
                                           OR EXISTS (SELECT 1 FROM c o WHERE o.id <> c.id AND o.path = c.path))
            THEN 'restricted/' || id || '/' || rest ELSE path END AS new_path
FROM c
"""


def check_documents(books: Books) -> DataFrame:
    """Library rows breaking a filing rule: one row per id and rule."""
    d = books.documents
    prefix = F.split_part(F.col("storage_path"), F.lit("/"), F.lit(1))
    good_tier = F.col("sensitivity").isin(*codes.SENSITIVITIES)
    rules = [
        ("manifest_not_restricted", (F.col("category") == "manifest") & (F.col("sensitivity") != "restricted")),
        ("prefix_mismatch", (prefix != F.col("sensitivity")) | ~prefix.isin(*codes.SENSITIVITIES)),
        ("too_large", F.col("size_bytes") > codes.MAX_FILE_BYTES),
        ("bad_sensitivity", ~good_tier),
    ]
    broken = F.filter(F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules]),
                      lambda x: x.isNotNull())
    return d.select("id", F.explode(broken).alias("rule"))


def document_display_rows(books: Books) -> DataFrame:
    """Library rows rendered for display."""
    d = books.documents
    access = F.when(F.col("sensitivity") == "restricted", F.lit("Restricted")).otherwise(F.lit("Internal"))
    return d.select("id", "title", C.label("category", codes.DOCUMENT_CATEGORY_LABELS).alias("category_label"),
                    C.or_dash("period").alias("period_text"), access.alias("access"),
                    C.megabytes_text("size_bytes").alias("size_text"),
                    C.long_date(C.utc_date("created_at")).alias("added"))


def storage_usage(books: Books) -> DataFrame:
    """Stored bytes and file counts per sensitivity tier and category."""
    d = books.documents
    return d.groupBy("sensitivity", "category").agg(
        F.count(F.lit(1)).alias("files"), F.count("size_bytes").alias("sized_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.max("size_bytes").alias("largest"),
        F.count_if(F.col("size_bytes") > codes.MAX_FILE_BYTES).alias("over_cap"))


CLASSIFY_FILE_NAMES_SQL = """
SELECT batch_id, file_index, file_name,
  CASE WHEN contains(lower(file_name), 'room_arrangement') OR contains(lower(file_name), 'room arrangement')
            OR contains(lower(file_name), 'manifest') OR contains(lower(file_name), 'pax') THEN 'manifest'
       WHEN contains(lower(file_name), 'hotel') THEN 'hotel_rates'
       WHEN contains(lower(file_name), 'budget') THEN 'budget'
       WHEN contains(lower(file_name), 'tracker') THEN 'tracker'
       WHEN contains(lower(file_name), 'invoice') OR contains(lower(file_name), 'billing') THEN 'invoice'
       WHEN contains(lower(file_name), 'air') OR contains(lower(file_name), 'flight') THEN 'airline'
       WHEN contains(lower(file_name), 'bus') OR contains(lower(file_name), 'transfer')
            OR contains(lower(file_name), 'coach') THEN 'transport'
       ELSE 'other' END AS guess
FROM fin_uploads
"""

_ROLES = "(SELECT id, CASE WHEN active THEN role END AS role FROM fin_profiles)"

ACCESS_MATRIX_SQL = f"""
SELECT r.id AS principal, r.role,
       coalesce(r.role IN ('clerk', 'manager', 'admin'), false) AS is_staff,
       coalesce(r.role IN ('manager', 'admin'), false) AS is_manager,
       CASE WHEN r.role IS NOT NULL THEN (SELECT count(*) FROM fin_documents WHERE sensitivity = 'internal') ELSE 0 END AS internal_docs,
       CASE WHEN r.role IN ('manager', 'admin') THEN (SELECT count(*) FROM fin_documents WHERE sensitivity = 'restricted') ELSE 0 END AS restricted_docs
FROM {_ROLES} r
"""

POLICY_WRITE_UPLOADS_SQL = f"""
SELECT u.batch_id, u.file_index, u.uploaded_by, r.role, coalesce(r.role IN ('manager', 'admin'), false) AS allowed
FROM fin_uploads u LEFT JOIN {_ROLES} r ON r.id = u.uploaded_by
"""

DOCUMENT_LIST_SQL = f"""
WITH me AS (SELECT min(role) AS role FROM {_ROLES} WHERE role = 'admin')
SELECT d.* FROM fin_documents d, me
WHERE (d.sensitivity = 'internal' AND me.role IS NOT NULL)
   OR (d.sensitivity = 'restricted' AND me.role IN ('manager', 'admin'))
ORDER BY d.created_at DESC, d.id
"""

CHECK_DOCUMENTS_SQL = """
SELECT id, 'manifest_not_restricted' AS rule FROM fin_documents WHERE category = 'manifest' AND sensitivity <> 'restricted'
UNION ALL
SELECT id, 'prefix_mismatch' FROM fin_documents
WHERE split_part(storage_path, '/', 1) <> sensitivity OR split_part(storage_path, '/', 1) NOT IN ('internal', 'restricted')
UNION ALL
SELECT id, 'too_large' FROM fin_documents WHERE size_bytes > 52428800
UNION ALL
SELECT id, 'bad_sensitivity' FROM fin_documents WHERE sensitivity NOT IN ('internal', 'restricted')
"""

STORAGE_USAGE_SQL = """
SELECT sensitivity, category, count(*) AS files, count(size_bytes) AS sized_files,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes, max(size_bytes) AS largest,
       count(*) FILTER (WHERE size_bytes > 52428800) AS over_cap
FROM fin_documents GROUP BY sensitivity, category
"""

DELETE_DOCUMENTS_SQL = f"""
WITH me AS (SELECT min(role) AS role FROM {_ROLES} WHERE role = 'admin')
SELECT d.* FROM fin_documents d, me
WHERE NOT (coalesce(me.role IN ('manager', 'admin'), false) AND coalesce(d.size_bytes > 52428800, false))
"""

DOCUMENT_DISPLAY_ROWS_SQL = """
SELECT id, title,
       CASE category WHEN 'manifest' THEN 'Passenger manifest' WHEN 'hotel_rates' THEN 'Hotel rates / masterlist'
         WHEN 'budget' THEN 'Budget sheet' WHEN 'invoice' THEN 'Supplier invoice' WHEN 'airline' THEN 'Airline booking'
         WHEN 'transport' THEN 'Transport / transfers' WHEN 'tracker' THEN 'Tracker' WHEN 'other' THEN 'Other'
         ELSE category END AS category_label,
       coalesce(nullif(period, ''), '—') AS period_text,
       CASE WHEN sensitivity = 'restricted' THEN 'Restricted' ELSE 'Internal' END AS access,
       CASE WHEN size_bytes IS NULL OR size_bytes = 0 THEN '—'
            ELSE CAST((size_bytes * 100 + 524288) // 1048576 // 100 AS VARCHAR) || '.' ||
                 lpad(CAST((size_bytes * 100 + 524288) // 1048576 % 100 AS VARCHAR), 2, '0') || ' MB' END AS size_text,
       strftime(CAST(timezone('UTC', created_at) AS DATE), '%b %-d, %Y') AS added
FROM fin_documents
"""

BATCH_FILE_LISTS_SQL = """
SELECT batch_id,
       string_agg(file_name || ' (' ||
                  CASE WHEN size_bytes IS NULL OR size_bytes = 0 THEN '—'
                       ELSE CAST((size_bytes * 100 + 524288) // 1048576 // 100 AS VARCHAR) || '.' ||
                            lpad(CAST((size_bytes * 100 + 524288) // 1048576 % 100 AS VARCHAR), 2, '0') || ' MB' END
                  || ')', ', ' ORDER BY file_index) AS files_text,
       count(*) AS files
FROM fin_uploads GROUP BY batch_id
"""

REGISTER_DOCUMENTS_SQL = """
WITH roles AS (SELECT id, CASE WHEN active THEN role END AS role FROM fin_profiles),
guessed AS (
  SELECT *, CASE WHEN contains(lower(file_name), 'room_arrangement') OR contains(lower(file_name), 'room arrangement')
                      OR contains(lower(file_name), 'manifest') OR contains(lower(file_name), 'pax') THEN 'manifest'
                 WHEN contains(lower(file_name), 'hotel') THEN 'hotel_rates'
                 WHEN contains(lower(file_name), 'budget') THEN 'budget'
                 WHEN contains(lower(file_name), 'tracker') THEN 'tracker'
                 WHEN contains(lower(file_name), 'invoice') OR contains(lower(file_name), 'billing') THEN 'invoice'
                 WHEN contains(lower(file_name), 'air') OR contains(lower(file_name), 'flight') THEN 'airline'
                 WHEN contains(lower(file_name), 'bus') OR contains(lower(file_name), 'transfer')
                      OR contains(lower(file_name), 'coach') THEN 'transport'
                 ELSE 'other' END AS guess
  FROM fin_uploads),
batch AS (SELECT batch_id, count(*) AS files, arg_min(guess, file_index) AS first_guess,
                 arg_min(category_input, file_index) AS batch_category FROM guessed GROUP BY batch_id),
ok AS (
  SELECT g.*, b.files, coalesce(b.batch_category, b.first_guess) AS category
  FROM guessed g JOIN batch b USING (batch_id) LEFT JOIN roles r ON r.id = g.uploaded_by
  WHERE NOT (g.size_bytes > 52428800) AND coalesce(r.role IN ('manager', 'admin'), false)),
h AS (SELECT *, md5(concat_ws(chr(1), 'document', batch_id, CAST(file_index AS VARCHAR))) AS hx,
             CASE WHEN category = 'manifest' THEN 'restricted' ELSE 'internal' END AS sensitivity FROM ok)
SELECT batch_id, file_index,
       substr(hx, 1, 8) || '-' || substr(hx, 9, 4) || '-' || substr(hx, 13, 4) || '-' || substr(hx, 17, 4) || '-' ||
         substr(hx, 21, 12) AS id,
       CASE WHEN files = 1 THEN coalesce(title_input, regexp_replace(file_name, '\\.[^.]+$', ''))
            ELSE coalesce(title_input, CAST(files AS VARCHAR) || ' files') || ' — ' || file_name END AS title,
       category, sensitivity, tour_id, period, notes,
       sensitivity || '/' || CAST(epoch_ms(uploaded_at) AS VARCHAR) || '-' || batch_id || '-' ||
         CAST(file_index AS VARCHAR) || '_' || regexp_replace(file_name, '[^a-zA-Z0-9._-]', '_', 'g') AS storage_path,
       file_name, nullif(mime_type, '') AS mime_type, size_bytes, uploaded_by, uploaded_at AS created_at
FROM h
"""
