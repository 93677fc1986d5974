"""Column layouts of the stored tables and the staged external catalogs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Position columns, stored as DECIMAL(11,7) degrees.
POSITION_COLUMNS = ["ra", "dec", "glon", "glat"]
POSITION_TYPE = T.DecimalType(11, 7)

# Photometry of the stored source table, in stored order (magnitude, error).
PHOTOMETRY_COLUMNS = [
    "w1mpro", "w1sigmpro", "w2mpro", "w2sigmpro", "w3mpro", "w3sigmpro",
    "w4mpro", "w4sigmpro", "j_m_2mass", "j_msig_2mass", "h_m_2mass",
    "h_msig_2mass", "k_m_2mass", "k_msig_2mass",
]

# Survey quality columns: only the raw catalog lines carry them.
QUALITY_DOUBLE_COLUMNS = ["w1snr", "w4snr", "w4rchi2", "xscprox"]
QUALITY_INT_COLUMNS = ["w4nm", "na", "nb", "n_2mass", "ext_flg"]
QUALITY_STRING_COLUMNS = ["cc_flags"]

SOURCE_COLUMNS = ["designation"] + POSITION_COLUMNS + PHOTOMETRY_COLUMNS
CATALOG_LINE_COLUMNS = (
    ["designation", "src_file"] + POSITION_COLUMNS + PHOTOMETRY_COLUMNS
    + QUALITY_DOUBLE_COLUMNS + QUALITY_INT_COLUMNS + QUALITY_STRING_COLUMNS
)


def _fields(names, dtype):
    return [T.StructField(n, dtype, True) for n in names]


SOURCE_TABLE = T.StructType(
    [T.StructField("id", T.LongType(), False),
     T.StructField("designation", T.StringType(), True)]
    + _fields(POSITION_COLUMNS, POSITION_TYPE)
    + _fields(PHOTOMETRY_COLUMNS, T.DoubleType())
)

CLEAN_LINE_SCHEMA = T.StructType(
    _fields(["designation", "src_file"], T.StringType())
    + _fields(POSITION_COLUMNS, POSITION_TYPE)
    + _fields(PHOTOMETRY_COLUMNS + QUALITY_DOUBLE_COLUMNS, T.DoubleType())
    + _fields(QUALITY_INT_COLUMNS, T.IntegerType())
    + _fields(QUALITY_STRING_COLUMNS, T.StringType())
)

# Raw catalog file columns as the files carry them (every column but src_file).
RAW_LINE_TYPES = {f.name: f.dataType for f in CLEAN_LINE_SCHEMA.fields
                  if f.name != "src_file"}
for _name in POSITION_COLUMNS:
    RAW_LINE_TYPES[_name] = T.DoubleType()

SUBJECT_TABLE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("line_id", T.LongType(), True),
    T.StructField("ddid", T.StringType(), True),
    T.StructField("wise_id", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("im_2massj", T.StringType(), True),
    T.StructField("im_2massk", T.StringType(), True),
])

CLASSIFICATION_TABLE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("line_id", T.LongType(), True),
    T.StructField("position", T.IntegerType(), True),
    T.StructField("vote_id", T.StringType(), True),
    T.StructField("ddid", T.StringType(), True),
    T.StructField("classified_as", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
])


@dataclass(frozen=True)
class CatalogSpec:
    """An external catalog: its staged table, match table and payload.

    ``payload`` lists the columns kept from a match, in the order used to
    break ties between equally near rows.
    """

    name: str
    stage_table: str
    payload: tuple
    ra: str = "_RAJ2000"
    dec: str = "_DEJ2000"
    radius_arcsec: float = 1.0

    @property
    def match_table(self) -> str:
        return self.name

    def match_schema(self) -> T.StructType:
        """Id, payload and the id of the matched source.

        A source has at most one row, so its id is also the row's own.
        """
        return T.StructType(
            [T.StructField("id", T.LongType(), False)] + _fields(self.payload, T.DoubleType())
            + [T.StructField("file_id", T.LongType(), True)])


# The five external catalogs and the payload columns each match keeps.
HIP = CatalogSpec("hip", "stage_hip",
                  ("Plx", "pmDE", "pmRA", "e_pmRA", "e_pmDE", "Hpmag", "e_Hpmag"))
URAT = CatalogSpec("urat", "stage_urat",
                   ("pmRA", "pmDE", "e_pm", "Bmag", "Vmag", "rmag", "imag", "gmag",
                    "e_Bmag", "e_Vmag", "e_rmag", "e_imag", "e_gmag"))
AIS = CatalogSpec("ais", "stage_ais", ("FUV", "NUV", "e_FUV", "e_NUV"))
HIP_MAIN = CatalogSpec("hip_main", "stage_hip_main",
                       ("BTmag", "VTmag", "e_BTmag", "e_VTmag"))
IPHAS = CatalogSpec("iphas", "stage_iphas", ("r", "rErr", "i", "iErr", "ha", "haErr"))

CATALOGS = (HIP, URAT, AIS, HIP_MAIN, IPHAS)
CATALOGS_BY_NAME = {c.name: c for c in CATALOGS}


def stored_tables() -> dict[str, T.StructType]:
    """The eight stored tables and their layouts."""
    tables = {"sed": SOURCE_TABLE, "subjects": SUBJECT_TABLE,
              "classifications": CLASSIFICATION_TABLE}
    for spec in CATALOGS:
        tables[spec.match_table] = spec.match_schema()
    return tables
