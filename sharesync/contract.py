"""The catalog contract: table schemas, keys, parent/child edges and copy lists.

Everything the operators assume about the host catalog is declared here as data,
so the checks in ``operators.checks`` and the generic copy and cascade operators
share one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
B = T.BooleanType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
BIN = T.BinaryType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "account": _schema(("id", S), ("email", S), ("name", S), ("deletedAt", TS)),
    "share_job": _schema(
        ("name", S), ("source_user_id", S), ("target_user_id", S), ("target_library_id", S),
        ("source_path_prefix", S), ("target_path_prefix", S), ("album_id", S), ("job_order", I),
    ),
    "media_asset": _schema(
        ("id", S), ("ownerId", S), ("libraryId", S), ("type", S), ("originalPath", S),
        ("originalFileName", S), ("checksum", BIN), ("checksumAlgorithm", S), ("thumbhash", BIN),
        ("livePhotoVideoId", S), ("stackId", S), ("duplicateId", S), ("status", S), ("visibility", S),
        ("fileCreatedAt", TS), ("fileModifiedAt", TS), ("localDateTime", TS), ("deletedAt", TS),
        ("isFavorite", B), ("isOffline", B), ("isExternal", B), ("isEdited", B),
        ("width", I), ("height", I), ("duration", L),
    ),
    "media_exif": _schema(
        ("assetId", S), ("make", S), ("model", S), ("lensModel", S), ("orientation", S), ("city", S),
        ("state", S), ("country", S), ("description", S), ("exposureTime", S), ("timeZone", S),
        ("projectionType", S), ("colorspace", S), ("dateTimeOriginal", TS), ("modifyDate", TS),
        ("exifImageWidth", I), ("exifImageHeight", I), ("iso", I), ("rating", I), ("fileSizeInByte", L),
        ("fNumber", D), ("focalLength", D), ("latitude", D), ("longitude", D), ("fps", D),
        ("tags", T.ArrayType(S, True)),
    ),
    "media_job_status": _schema(
        ("assetId", S), ("facesRecognizedAt", TS), ("metadataExtractedAt", TS),
        ("duplicatesDetectedAt", TS), ("ocrAt", TS),
    ),
    "smart_vector": _schema(("assetId", S), ("embedding", T.ArrayType(T.FloatType(), True))),
    "media_file": _schema(
        ("id", S), ("assetId", S), ("type", S), ("path", S), ("isEdited", B), ("isProgressive", B),
    ),
    "media_face": _schema(
        ("id", S), ("assetId", S), ("personId", S), ("imageWidth", I), ("imageHeight", I),
        ("boundingBoxX1", I), ("boundingBoxY1", I), ("boundingBoxX2", I), ("boundingBoxY2", I),
        ("sourceType", S), ("updatedAt", TS), ("deletedAt", TS), ("isVisible", B),
    ),
    "face_person": _schema(
        ("id", S), ("ownerId", S), ("name", S), ("thumbnailPath", S), ("faceAssetId", S),
        ("color", S), ("birthDate", T.DateType()), ("isHidden", B), ("isFavorite", B),
    ),
    "asset_link": _schema(
        ("id", S), ("source_asset_id", S), ("target_asset_id", S), ("source_user_id", S),
        ("target_user_id", S), ("synced_at", TS),
    ),
    "person_link": _schema(
        ("id", S), ("source_person_id", S), ("target_person_id", S), ("source_user_id", S),
        ("target_user_id", S),
    ),
    "skip_list": _schema(("source_asset_id", S), ("target_user_id", S), ("reason", S), ("skipped_at", TS)),
}

CATALOG_TABLES = tuple(SCHEMAS)

# Tables owned by the sync itself: absent ones start empty instead of failing the read.
TRACKING_TABLES = ("asset_link", "person_link", "skip_list")

# Metadata columns copied from a source asset to its replica (the copy allowlist).
EXIF_COPY_COLUMNS = (
    "make", "model", "exifImageWidth", "exifImageHeight", "fileSizeInByte", "orientation",
    "dateTimeOriginal", "modifyDate", "lensModel", "fNumber", "focalLength", "iso", "latitude",
    "longitude", "city", "state", "country", "description", "fps", "exposureTime", "livePhotoCID",
    "timeZone", "projectionType", "profileDescription", "colorspace", "bitsPerSample", "autoStackId",
    "rating", "tags", "lockedProperties",
)

# Child -> parent references that a cascade follows and the constraint check verifies.
EDGES = (
    ("media_exif", "assetId", "media_asset", "id"),
    ("media_job_status", "assetId", "media_asset", "id"),
    ("smart_vector", "assetId", "media_asset", "id"),
    ("media_file", "assetId", "media_asset", "id"),
    ("media_face", "assetId", "media_asset", "id"),
    ("media_asset", "ownerId", "account", "id"),
    ("face_person", "ownerId", "account", "id"),
)

# Unique keys per table; a tuple of columns is a composite key.
KEYS = (
    ("media_asset", ("id",)),
    ("media_file", ("id",)),
    ("media_face", ("id",)),
    ("face_person", ("id",)),
    ("asset_link", ("id",)),
    ("person_link", ("id",)),
    ("account", ("id",)),
    ("media_exif", ("assetId",)),
    ("media_job_status", ("assetId",)),
    ("smart_vector", ("assetId",)),
    ("asset_link", ("source_asset_id", "target_user_id")),
    ("skip_list", ("source_asset_id", "target_user_id")),
    ("asset_link", ("target_asset_id",)),
    ("person_link", ("source_person_id", "target_user_id")),
)

# Columns of a clone that take fixed values instead of the source's.
CLONE_FORCED = {
    "isFavorite": False,
    "isExternal": True,
    "livePhotoVideoId": None,
    "stackId": None,
    "duplicateId": None,
    "deletedAt": None,
    "isEdited": False,
}

# Columns of a clone copied unchanged from its source.
CLONE_COPIED = (
    "type", "originalFileName", "checksum", "checksumAlgorithm", "thumbhash", "fileCreatedAt",
    "fileModifiedAt", "localDateTime", "duration", "isOffline", "status", "visibility", "width", "height",
)

# Skip reasons recorded in the never-retry list.
REASON_DUPLICATE_FILENAME = "duplicate_filename"
REASON_DUPLICATE_CHECKSUM = "duplicate_checksum"

# Root under which all derived files and person thumbnails must live.
UPLOAD_ROOT = "/data"

BOX = ("boundingBoxX1", "boundingBoxY1", "boundingBoxX2", "boundingBoxY2")

# Host tables the sync copies or updates when present.  The catalog reader gives
# an empty table with this schema when one is absent, so copies of them simply
# produce no rows.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "asset_ocr": _schema(
        ("id", S), ("assetId", S), ("x1", D), ("y1", D), ("x2", D), ("y2", D), ("x3", D), ("y3", D),
        ("x4", D), ("y4", D), ("boxScore", D), ("textScore", D), ("text", S), ("isVisible", B),
    ),
    "ocr_search": _schema(("assetId", S), ("text", S)),
    "asset_video": _schema(
        ("assetId", S), ("codecName", S), ("formatName", S), ("formatLongName", S), ("pixelFormat", S),
        ("bitrate", I), ("frameCount", I), ("timeBase", I), ("index", I), ("profile", I), ("level", I),
        ("colorPrimaries", I), ("colorTransfer", I), ("colorMatrix", I),
        ("dvProfile", I), ("dvLevel", I), ("dvBlSignalCompatibilityId", I),
    ),
    "asset_audio": _schema(("assetId", S), ("codecName", S), ("bitrate", I), ("index", I), ("profile", I)),
    "asset_keyframe": _schema(
        ("assetId", S), ("pts", T.ArrayType(I)), ("accDuration", T.ArrayType(I)), ("ownDuration", T.ArrayType(I)),
        ("totalDuration", I), ("packetCount", I), ("outputFrames", I),
    ),
    "asset_edit": _schema(("assetId", S), ("action", S), ("parameters", S), ("sequence", I)),
    "face_search": _schema(("faceId", S), ("embedding", T.ArrayType(T.FloatType(), True))),
    "album_asset": _schema(("albumId", S), ("assetId", S)),
    "album": _schema(("id", S), ("updatedAt", TS), ("deletedAt", TS)),
    # Person mappings that point at a person of the tenant's own, not at a mirror made for it.
    "adopted_link": _schema(("link_id", S)),
    # The last event of a change feed that was applied to a row, so that older ones arriving later are known as such.
    "feed_position": _schema(("table_name", S), ("row_key", S), ("sequence", L)),
}

# Stream metadata tables copied for videos, keyed by asset.
STREAM_TABLES = ("asset_video", "asset_audio", "asset_keyframe")

# The key by which rows of each table are matched.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    **{t: ("id",) for t in ("account", "media_asset", "media_file", "media_face", "face_person", "asset_link", "person_link", "asset_ocr", "album")},
    **{t: ("assetId",) for t in ("media_exif", "media_job_status", "smart_vector", "ocr_search", *STREAM_TABLES)},
    "share_job": ("name", "job_order"),
    "skip_list": ("source_asset_id", "target_user_id"),
    "face_search": ("faceId",),
    "asset_edit": ("assetId", "sequence"),
    "album_asset": ("albumId", "assetId"),
    "adopted_link": ("link_id",),
    "feed_position": ("table_name", "row_key"),
}

# What happens to rows of a table when the row that a column of theirs names is deleted:
# (table, column, table it refers to, action). A new child table needs a line here and nothing else.
CASCADES = (
    *[(t, "assetId", "media_asset", "delete") for t in (
        "media_exif", "media_job_status", "smart_vector", "media_file", "media_face", "album_asset", "asset_ocr", "ocr_search",
        "asset_edit", *STREAM_TABLES)],
    ("asset_link", "source_asset_id", "media_asset", "delete"),
    ("asset_link", "target_asset_id", "media_asset", "delete"),
    ("face_search", "faceId", "media_face", "delete"),
    ("face_person", "faceAssetId", "media_face", "set_null"),
    ("media_face", "personId", "face_person", "set_null"),
    ("person_link", "target_person_id", "face_person", "delete"),
    ("adopted_link", "link_id", "person_link", "delete"),
)
