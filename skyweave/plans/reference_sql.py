r"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the input tables registered as
views under their own names.  The test suite runs them with DuckDB and
compares the rows with the Spark jobs; they restate the rules in plain SQL,
independently of the DataFrame code.
"""

_WS = r"[\s\pZ\x{85}\x{1C}-\x{1F}\x{0B}]"
def strip(x: str) -> str:
    """SQL removing white space at both ends of ``x``."""
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _isnan(c: str) -> str:
    # Written with isfinite/isinf: DuckDB's isnan misses some NaN read from Parquet.
    return f"(NOT isfinite({c}) AND NOT isinf({c}))"


def _dbl(c: str) -> str:
    return f"CASE WHEN {_isnan(c)} THEN NULL ELSE round({c}, 7) END"


def _pos(c: str) -> str:
    return f"CAST({_dbl(c)} AS DECIMAL(11,7))"


_PHOT = ["w1mpro", "w1sigmpro", "w2mpro", "w2sigmpro", "w3mpro", "w3sigmpro", "w4mpro",
         "w4sigmpro", "j_m_2mass", "j_msig_2mass", "h_m_2mass", "h_msig_2mass",
         "k_m_2mass", "k_msig_2mass"]
_POS = ["ra", "dec", "glon", "glat"]


def _sentinel(c: str) -> str:
    return f"CASE WHEN {c} IN ('nan', 'masked', '--') THEN NULL ELSE {c} END"


CLEAN_LINES = (
    "SELECT " + _sentinel(strip("designation")) + " AS designation, "
    + _sentinel("src_file") + " AS src_file, "
    + ", ".join(f"{_pos(c)} AS {c}" for c in _POS) + ", "
    + ", ".join(f"{_dbl(c)} AS {c}" for c in _PHOT + ["w1snr", "w4snr", "w4rchi2", "xscprox"]) + ", "
    + "w4nm, na, nb, n_2mass, ext_flg, " + _sentinel("cc_flags") + " AS cc_flags, "
    + "row_number() OVER () AS _ord FROM wise_sources"
)

CLEAN_SOURCE_ROWS = "SELECT * EXCLUDE (_ord) FROM (" + CLEAN_LINES + ")"

EXCLUSION_NAMES = (
    "SELECT DISTINCT file_name, line_no, " + strip("text") + " AS designation "
    "FROM exclusion_lines WHERE starts_with(file_name, 'remove_') "
    "AND starts_with(" + strip("text") + ", 'J')"
)

_FIRST = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY designation ORDER BY _ord) AS _rn FROM (" + CLEAN_LINES + ") "
    "WHERE designation IS NOT NULL) WHERE _rn = 1"
)

_SOURCES = (
    "SELECT row_number() OVER (ORDER BY designation) AS id, designation, "
    + ", ".join(_POS + _PHOT) + " FROM (" + _FIRST + ") f "
    "WHERE designation NOT IN (SELECT designation FROM (" + EXCLUSION_NAMES + "))"
)

BUILD_SOURCE_CATALOG = _SOURCES

DUPLICATE_DESIGNATIONS = (
    "SELECT " + strip("designation") + " AS designation, count(*) AS n_rows, "
    "count(DISTINCT src_file) AS n_files, "
    "count(DISTINCT (ra, dec, glon, glat, " + ", ".join(_PHOT) + ", w1snr, w4snr, w4rchi2, "
    "xscprox, w4nm, na, nb, n_2mass, ext_flg, cc_flags)) = 1 AS identical "
    "FROM wise_sources GROUP BY 1 HAVING count(*) > 1"
)

ASSIGN_SOURCE_IDS = (
    "SELECT designation, row_number() OVER (ORDER BY designation) AS id FROM "
    "(SELECT DISTINCT " + strip("designation") + " AS designation FROM wise_sources)"
)

EXCLUSION_LIST_AUDIT = (
    "WITH f AS (SELECT DISTINCT file_name FROM exclusion_lines WHERE starts_with(file_name, 'remove_')), "
    "d AS (SELECT file_name, arg_min(TRY_CAST(regexp_replace(split_part(" + strip("text") + ", '=', -1), "
    "'\\s', '', 'g') AS BIGINT), line_no) AS declared FROM exclusion_lines "
    "WHERE starts_with(file_name, 'remove_') AND starts_with(" + strip("text") + ", '\\RowsRetrieved') "
    "AND contains(text, '=') GROUP BY 1), "
    "n AS (SELECT file_name, count(*) AS names, count(DISTINCT designation) AS distinct_names "
    "FROM (" + EXCLUSION_NAMES + ") GROUP BY 1) "
    "SELECT f.file_name, CASE WHEN regexp_matches(f.file_name, 'glat[^_]*_') "
    "THEN regexp_extract(f.file_name, 'glat([^_]*)_', 1) END AS band, declared, "
    "coalesce(names, 0) AS names, coalesce(distinct_names, 0) AS distinct_names, "
    "coalesce(declared = coalesce(names, 0), false) AS ok "
    "FROM f LEFT JOIN d USING (file_name) LEFT JOIN n USING (file_name)"
)

EXCLUSION_OVERLAP = (
    "SELECT designation, count(DISTINCT file_name) AS n_files, count(*) AS n_lines, "
    "designation IN (SELECT " + strip("designation") + " FROM wise_sources) AS in_catalog "
    "FROM (" + EXCLUSION_NAMES + ") GROUP BY designation"
)

_SUBJECT_PARSED = (
    "SELECT line_id, doc, CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS j "
    "FROM subject_docs"
)

_SUBJECT_REASON = (
    "SELECT line_id, doc, j, CASE WHEN j IS NULL THEN 'bad_json' "
    "WHEN json_type(j, '$._id.\"$oid\"') IS DISTINCT FROM 'VARCHAR' THEN 'missing_id' "
    "WHEN NOT list_contains(json_keys(j), 'state') THEN 'missing_state' "
    "WHEN json_type(j, '$.metadata') IS DISTINCT FROM 'OBJECT' THEN 'missing_metadata' "
    "WHEN json_type(j, '$.location') IS DISTINCT FROM 'OBJECT' THEN 'missing_location' END AS reason "
    "FROM (" + _SUBJECT_PARSED + ")"
)

SUBJECT_REJECTS = "SELECT line_id, reason, doc FROM (" + _SUBJECT_REASON + ") WHERE reason IS NOT NULL"

INGEST_SUBJECTS = (
    "SELECT line_id, json_extract_string(j, '$._id.\"$oid\"') AS ddid, "
    "json_extract_string(j, '$.metadata.wise_id') AS wise_id, json_extract_string(j, '$.state') AS state, "
    "json_extract_string(j, '$.location.\"2massj\"') AS im_2massj, "
    "json_extract_string(j, '$.location.\"2massk\"') AS im_2massk "
    "FROM (" + _SUBJECT_REASON + ") WHERE reason IS NULL"
)

_VOTE_PARSED = (
    "SELECT line_id, received_at, doc, CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' "
    "THEN doc END AS j FROM vote_docs"
)

_VOTE_REASON = (
    "SELECT *, CASE WHEN j IS NULL THEN 'bad_json' "
    "WHEN json_type(j, '$.subject_ids[0].\"$oid\"') IS DISTINCT FROM 'VARCHAR' THEN 'no_subject' "
    "WHEN json_type(j, '$.annotations') IS DISTINCT FROM 'ARRAY' THEN 'missing_annotations' END AS reason "
    "FROM (" + _VOTE_PARSED + ")"
)

VOTE_REJECTS = "SELECT line_id, reason, doc FROM (" + _VOTE_REASON + ") WHERE reason IS NOT NULL"

_VALID_VOTES = (
    "SELECT line_id, received_at, doc, j, json_extract_string(j, '$._id.\"$oid\"') AS vote_id, "
    "json_extract_string(j, '$.subject_ids[0].\"$oid\"') AS ddid, "
    "json_extract_string(j, '$.user_name') AS user_name, "
    "TRY_CAST(json_extract_string(j, '$.created_at.\"$date\"') AS TIMESTAMP) AS created_at "
    "FROM (" + _VOTE_REASON + ") WHERE reason IS NULL"
)

_ANNOTATIONS = (
    "SELECT v.*, a.i AS position, json_extract(j, '$.annotations[' || (a.i - 1) || ']') AS ann "
    "FROM (" + _VALID_VOTES + ") v, "
    "LATERAL (SELECT unnest(range(1::BIGINT, CAST(json_array_length(j, '$.annotations') AS BIGINT) + 1)) AS i) a"
)

_LABELS = (
    "SELECT line_id, CAST(position AS INTEGER) AS position, vote_id, ddid, "
    "json_extract_string(ann, '$.classified_as') AS classified_as, created_at, user_name "
    "FROM (" + _ANNOTATIONS + ") WHERE json_type(ann) = 'OBJECT' "
    "AND list_contains(json_keys(ann), 'classified_as')"
)

INGEST_VOTES = "SELECT line_id, position, vote_id, ddid, classified_as, created_at FROM (" + _LABELS + ")"

LABEL_COUNTS_PER_SUBJECT = (
    "SELECT ddid, classified_as AS label, count(*) AS n_rows, count(DISTINCT vote_id) AS n_votes "
    "FROM (" + _LABELS + ") WHERE classified_as IS NOT NULL GROUP BY 1, 2"
)

LABEL_VOCABULARY = (
    "SELECT classified_as AS label, lower(" + strip("classified_as") + ") AS normalized, "
    "count(*) AS n_rows, count(DISTINCT vote_id) AS n_votes, count(DISTINCT ddid) AS n_subjects "
    "FROM (" + _LABELS + ") WHERE classified_as IS NOT NULL GROUP BY 1"
)

SUBJECT_CONSENSUS = (
    "WITH l AS (SELECT DISTINCT ddid, classified_as AS label, vote_id FROM (" + _LABELS + ") "
    "WHERE classified_as IS NOT NULL AND vote_id IS NOT NULL), "
    "c AS (SELECT ddid, label, count(*) AS n FROM l GROUP BY 1, 2), "
    "t AS (SELECT ddid, count(DISTINCT vote_id) AS n_labelled FROM l GROUP BY 1) "
    "SELECT ddid, label, n AS n_votes, n_labelled, n / n_labelled AS share FROM "
    "(SELECT *, row_number() OVER (PARTITION BY ddid ORDER BY n DESC, label) AS rn FROM c) "
    "JOIN t USING (ddid) WHERE rn = 1"
)

VOTER_ACTIVITY = (
    "WITH v AS (SELECT * FROM (" + _VALID_VOTES + ") WHERE user_name IS NOT NULL), "
    "l AS (SELECT line_id, count(*) AS n FROM (" + _LABELS + ") WHERE classified_as IS NOT NULL GROUP BY 1) "
    "SELECT user_name, count(DISTINCT vote_id) AS n_votes, count(DISTINCT ddid) AS n_subjects, "
    "coalesce(sum(n), 0) AS n_labels, min(created_at) AS first_vote, max(created_at) AS last_vote "
    "FROM v LEFT JOIN l USING (line_id) GROUP BY 1"
)

DAILY_VOTE_COUNTS = (
    "WITH v AS (SELECT * FROM (" + _VALID_VOTES + ") WHERE created_at IS NOT NULL), "
    "l AS (SELECT line_id, count(*) AS n FROM (" + _LABELS + ") WHERE classified_as IS NOT NULL GROUP BY 1) "
    "SELECT CAST(created_at AS DATE) AS day, count(DISTINCT vote_id) AS n_votes, "
    "count(DISTINCT user_name) AS n_users, coalesce(sum(n), 0) AS n_labels "
    "FROM v LEFT JOIN l USING (line_id) GROUP BY 1"
)

LATE_VOTE_REPORT = (
    "SELECT line_id, vote_id, created_at, received_at, lag_days FROM (SELECT *, "
    "(epoch_us(received_at) - epoch_us(created_at)) / 86400000000.0 AS lag_days FROM ("
    + _VALID_VOTES + ") WHERE created_at IS NOT NULL) WHERE lag_days > 7"
)

ORPHAN_VOTES = (
    "SELECT ddid, count(*) AS n_rows, count(DISTINCT vote_id) AS n_votes, min(created_at) AS first_created "
    "FROM (" + _LABELS + ") WHERE ddid NOT IN (SELECT ddid FROM (" + INGEST_SUBJECTS + ")) GROUP BY 1"
)

SUBJECT_STATE_COUNTS = (
    "WITH s AS (" + INGEST_SUBJECTS + "), "
    "c AS (SELECT ddid FROM s GROUP BY ddid HAVING count(DISTINCT coalesce(state, chr(0))) > 1) "
    "SELECT state, count(*) AS n_rows, count(DISTINCT ddid) AS n_subjects, "
    "count(DISTINCT CASE WHEN ddid IN (SELECT ddid FROM c) THEN ddid END) AS n_conflicting "
    "FROM s GROUP BY state"
)

DUPLICATE_VOTE_EXPORTS = (
    "SELECT vote_id, count(*) AS n_lines, arg_min(line_id, (received_at, line_id)) AS first_line_id, "
    "count(DISTINCT doc) = 1 AS identical FROM (SELECT line_id, received_at, doc, "
    "json_extract_string(j, '$._id.\"$oid\"') AS vote_id FROM (" + _VOTE_PARSED + ") "
    "WHERE json_type(j, '$._id.\"$oid\"') = 'VARCHAR') GROUP BY 1 HAVING count(*) >= 2"
)

SOURCE_COLORS = (
    "SELECT designation, w1mpro - w2mpro AS w1_w2, w2mpro - w3mpro AS w2_w3, w3mpro - w4mpro AS w3_w4, "
    "w1mpro - w4mpro AS w1_w4, k_m_2mass - w1mpro AS k_w1, "
    "CASE WHEN sqrt(w1sigmpro ^ 2 + w4sigmpro ^ 2) <> 0 THEN (w1mpro - w4mpro) / "
    "sqrt(w1sigmpro ^ 2 + w4sigmpro ^ 2) END AS excess_sigma FROM (" + _SOURCES + ")"
)

SELECT_EXCESS_CANDIDATES = (
    "SELECT designation, w1mpro, w4mpro, (w1mpro - w4mpro) / sqrt(w1sigmpro ^ 2 + w4sigmpro ^ 2) "
    "AS excess_sigma, glat, ext_flg FROM (" + _FIRST + ") WHERE coalesce("
    "w1mpro > 3.5 AND w4mpro < w1mpro - 0.25 "
    "AND w1mpro > w4mpro + 5 * sqrt(w1sigmpro ^ 2 + w4sigmpro ^ 2) "
    "AND w4sigmpro IS NOT NULL AND w1sigmpro IS NOT NULL AND w4snr >= 10 AND w4rchi2 < 1.3 "
    "AND w4nm > 5 AND w1snr >= 10 AND na = 0 AND nb = 1 AND n_2mass = 1 AND cc_flags IS NOT NULL "
    "AND substring(cc_flags, 1, 1) NOT IN ('D', 'H', 'O', 'P') "
    "AND substring(cc_flags, 4, 1) NOT IN ('D', 'H', 'O', 'P') "
    "AND (xscprox IS NULL OR xscprox > 30), false)"
)

BAND_EXCLUSIONS = (
    "SELECT b.band, c.designation FROM (" + SELECT_EXCESS_CANDIDATES + ") c JOIN (VALUES "
    "('-60to-50', -60, -50), ('-30to-25', -30, -25), ('-25to-20', -25, -20), ('-20to-15', -20, -15), "
    "('+15to+20', 15, 20), ('+20to+25', 20, 25), ('+25to+30', 25, 30), ('+50to+60', 50, 60)) "
    "b(band, lo, hi) ON c.glat > b.lo AND c.glat <= b.hi WHERE c.ext_flg > 0"
)

SKY_DENSITY_GRID = (
    "SELECT CAST(floor(ra) AS INTEGER) % 360 AS ra_cell, CAST(least(floor(dec), 89) AS INTEGER) AS dec_cell, "
    "count(*) AS n, avg(w1mpro) AS mean_w1 FROM (" + _SOURCES + ") "
    "WHERE ra IS NOT NULL AND dec IS NOT NULL GROUP BY 1, 2"
)

BAND_MAGNITUDE_STATS = (
    "SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, "
    "min(value) AS min, max(value) AS max FROM (UNPIVOT (SELECT " + ", ".join(_PHOT)
    + " FROM (" + _SOURCES + ")) ON " + ", ".join(_PHOT) + " INTO NAME column_name VALUE value) "
    "GROUP BY 1"
)

SOURCE_SED_LONG = (
    "SELECT designation, band, wavelength_um, mag, err FROM (" + " UNION ALL ".join(
        f"SELECT designation, '{b}' AS band, {w} AS wavelength_um, {m} AS mag, {e} AS err "
        f"FROM ({_SOURCES})"
        for b, m, e, w in [("W1", "w1mpro", "w1sigmpro", 3.4), ("W2", "w2mpro", "w2sigmpro", 4.6),
                           ("W3", "w3mpro", "w3sigmpro", 12.0), ("W4", "w4mpro", "w4sigmpro", 22.0),
                           ("J", "j_m_2mass", "j_msig_2mass", 1.235),
                           ("H", "h_m_2mass", "h_msig_2mass", 1.662),
                           ("K", "k_m_2mass", "k_msig_2mass", 2.159)])
    + ") WHERE mag IS NOT NULL"
)

MULTI_SUBJECT_SOURCES = (
    "SELECT wise_id AS designation, count(DISTINCT ddid) AS n_subjects, count(*) AS n_lines, "
    "list_sort(list(DISTINCT ddid)) AS ddids FROM (" + INGEST_SUBJECTS + ") "
    "WHERE wise_id IN (SELECT designation FROM (" + _SOURCES + ")) GROUP BY 1 "
    "HAVING count(DISTINCT ddid) >= 2"
)

_SEP = ("2 * asin(least(1, sqrt(pow(sin(radians(c._DEJ2000 - CAST(s.dec AS DOUBLE)) / 2), 2) "
        "+ cos(radians(CAST(s.dec AS DOUBLE))) * cos(radians(c._DEJ2000)) "
        "* pow(sin(radians(c._RAJ2000 - CAST(s.ra AS DOUBLE)) / 2), 2)))) * 206264.80624709636")

_URAT_PAIRS = (
    "SELECT s.id, s.designation, c.*, " + _SEP + " AS sep FROM (" + _SOURCES + ") s "
    "JOIN stage_urat c ON abs(c._DEJ2000 - CAST(s.dec AS DOUBLE)) <= 0.0003 "
    "WHERE s.ra IS NOT NULL AND s.dec IS NOT NULL AND c._RAJ2000 IS NOT NULL "
    "AND c._DEJ2000 IS NOT NULL AND isfinite(c._RAJ2000) AND isfinite(c._DEJ2000) "
    "AND " + _SEP + " <= 1.0"
)

CONE_JOIN_PAIRS = "SELECT designation, row_id, round(sep, 6) AS sep_arcsec FROM (" + _URAT_PAIRS + ")"

_URAT_PAYLOAD = ["pmRA", "pmDE", "e_pm", "Bmag", "Vmag", "rmag", "imag", "gmag",
                 "e_Bmag", "e_Vmag", "e_rmag", "e_imag", "e_gmag"]
_TIE = ", ".join(f"CASE WHEN {c} IS NULL OR {_isnan(c)} THEN 1 ELSE 0 END, "
                 f"CASE WHEN {_isnan(c)} THEN NULL ELSE {c} END" for c in _URAT_PAYLOAD)

_URAT_BEST = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY sep, " + _TIE
    + ", row_id) AS rn, count(*) OVER (PARTITION BY id) AS n_matches FROM (" + _URAT_PAIRS
    + ")) WHERE rn = 1"
)

BEST_MATCH_URAT = (
    "SELECT designation, row_id, round(sep, 6) AS sep_arcsec, n_matches, pmRA, Vmag FROM ("
    + _URAT_BEST + ")"
)

ENRICH_URAT = (
    "SELECT designation, " + ", ".join(f"{_dbl(c)} AS {c}" for c in _URAT_PAYLOAD)
    + " FROM (" + _URAT_BEST + ")"
)

COMPOSITE_REPORT = (
    "WITH src AS (" + _SOURCES + "), subj AS (" + INGEST_SUBJECTS + "), "
    "lab AS (SELECT DISTINCT ddid, classified_as FROM (" + _LABELS + ") WHERE classified_as IS NOT NULL), "
    "sl AS (SELECT s.*, l.classified_as FROM subj s JOIN lab l USING (ddid) WHERE s.wise_id IS NOT NULL), "
    "rep AS (SELECT wise_id, ddid, state, im_2massj AS \"2mass_imagj\", im_2massk AS \"2mass_image_k\" "
    "FROM (SELECT *, row_number() OVER (PARTITION BY wise_id ORDER BY ddid, line_id) AS rn FROM sl) WHERE rn = 1), "
    "agg AS (SELECT * FROM (SELECT wise_id, string_agg(DISTINCT classified_as, ';' ORDER BY classified_as) "
    "AS classification FROM sl GROUP BY wise_id) JOIN rep USING (wise_id)), "
    "u AS (SELECT * FROM (" + ENRICH_URAT + ")) "
    "SELECT src.designation, classification, agg.ddid, agg.state, \"2mass_imagj\", \"2mass_image_k\", "
    "ra, dec, glon, glat, w1mpro, w2mpro, w3mpro, w4mpro, j_m_2mass, h_m_2mass, k_m_2mass, "
    "u.pmRA, u.pmDE, u.Bmag, u.Vmag, u.rmag, u.imag, u.gmag "
    "FROM src JOIN agg ON agg.wise_id = src.designation LEFT JOIN u ON u.designation = src.designation"
)

COMPOSITE_REPORT_CASE_INSENSITIVE = (
    "WITH src AS (" + _SOURCES + "), subj AS (SELECT *, rtrim(lower(wise_id), ' ') AS k FROM ("
    + INGEST_SUBJECTS + ") WHERE wise_id IS NOT NULL), "
    "lab AS (SELECT DISTINCT ddid, rtrim(lower(classified_as), ' ') AS label FROM (" + _LABELS + ") "
    "WHERE classified_as IS NOT NULL), "
    "sl AS (SELECT s.*, l.label FROM subj s JOIN lab l USING (ddid)), "
    "rep AS (SELECT k, ddid, state FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY ddid, line_id) "
    "AS rn FROM sl) WHERE rn = 1), "
    "agg AS (SELECT * FROM (SELECT k, string_agg(DISTINCT label, ';' ORDER BY label) AS classification "
    "FROM sl GROUP BY k) JOIN rep USING (k)), "
    "u AS (" + ENRICH_URAT + ") "
    "SELECT src.designation, classification, agg.ddid, agg.state, w1mpro, w4mpro, u.Vmag "
    "FROM src JOIN agg ON agg.k = rtrim(lower(src.designation), ' ') "
    "LEFT JOIN u ON u.designation = src.designation"
)

SOURCE_LABEL_SUMMARY = (
    "WITH src AS (" + _SOURCES + "), "
    "r AS (SELECT DISTINCT s.wise_id AS designation, s.ddid, l.vote_id, l.classified_as AS label "
    "FROM (" + INGEST_SUBJECTS + ") s JOIN (" + _LABELS + ") l USING (ddid) "
    "WHERE l.classified_as IS NOT NULL AND s.wise_id IN (SELECT designation FROM src)), "
    "pl AS (SELECT designation, label, count(DISTINCT vote_id) AS v FROM r GROUP BY 1, 2), "
    "top AS (SELECT designation, arg_min(label, (-v, label)) AS top_label, count(*) AS n_labels FROM pl GROUP BY 1), "
    "tot AS (SELECT designation, count(DISTINCT ddid) AS n_subjects, count(DISTINCT vote_id) AS n_votes, "
    "count(DISTINCT CASE WHEN label = 'good' THEN vote_id END) AS g FROM r GROUP BY 1) "
    "SELECT designation, n_subjects, n_votes, n_labels, top_label, "
    "CASE WHEN n_votes > 0 THEN g / n_votes END AS good_share FROM tot JOIN top USING (designation)"
)

TOP_VOTERS = (
    "SELECT CAST(row_number() OVER (ORDER BY n_votes DESC, user_name) AS INTEGER) AS rank, user_name, n_votes "
    "FROM (" + VOTER_ACTIVITY + ") ORDER BY n_votes DESC, user_name LIMIT 100"
)

DEDUPE_STAGED_CATALOG = (
    "WITH g AS (SELECT row_id, min(row_id) OVER w AS keep_id, count(*) OVER w AS group_size "
    "FROM stage_urat WINDOW w AS (PARTITION BY _RAJ2000, _DEJ2000, " + ", ".join(_URAT_PAYLOAD) + ")) "
    "SELECT * FROM g WHERE group_size > 1"
)

_PAYLOADS = {
    "hip": ("stage_hip", ["Plx", "pmDE", "pmRA", "e_pmRA", "e_pmDE", "Hpmag", "e_Hpmag"]),
    "urat": ("stage_urat", _URAT_PAYLOAD),
    "ais": ("stage_ais", ["FUV", "NUV", "e_FUV", "e_NUV"]),
    "hip_main": ("stage_hip_main", ["BTmag", "VTmag", "e_BTmag", "e_VTmag"]),
    "iphas": ("stage_iphas", ["r", "rErr", "i", "iErr", "ha", "haErr"]),
}


def _pairs(catalog: str) -> str:
    table, _ = _PAYLOADS[catalog]
    return _URAT_PAIRS.replace("JOIN stage_urat c", f"JOIN {table} c")


def _best(catalog: str) -> str:
    _, payload = _PAYLOADS[catalog]
    tie = ", ".join(f"CASE WHEN {c} IS NULL OR {_isnan(c)} THEN 1 ELSE 0 END, "
                    f"CASE WHEN {_isnan(c)} THEN NULL ELSE {c} END" for c in payload)
    return ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY sep, " + tie
            + ", row_id) AS rn, count(*) OVER (PARTITION BY id) AS n_matches FROM (" + _pairs(catalog)
            + ")) WHERE rn = 1")


def enrich_sql(catalog: str) -> str:
    _, payload = _PAYLOADS[catalog]
    return ("SELECT designation, " + ", ".join(f"{_dbl(c)} AS {c}" for c in payload)
            + " FROM (" + _best(catalog) + ")")


_STATUS = (
    "SELECT s.id, s.designation, k.catalog, CASE WHEN s.ra IS NULL OR s.dec IS NULL THEN 'no_position' "
    "WHEN coalesce(n.n, 0) > 0 THEN 'matched' ELSE 'no_data' END AS status, "
    "CASE WHEN s.ra IS NULL OR s.dec IS NULL THEN 0 ELSE coalesce(n.n, 0) END AS n_candidates "
    "FROM (" + _SOURCES + ") s CROSS JOIN (VALUES ('hip'), ('urat'), ('ais'), ('hip_main'), ('iphas')) k(catalog) "
    "LEFT JOIN (" + " UNION ALL ".join(
        f"SELECT id, '{c}' AS catalog, count(*) AS n FROM ({_pairs(c)}) GROUP BY id" for c in _PAYLOADS)
    + ") n ON n.id = s.id AND n.catalog = k.catalog"
)

MATCH_STATUS = "SELECT designation, catalog, status, n_candidates FROM (" + _STATUS + ")"

MATCH_RATE_BY_LATITUDE = (
    "SELECT catalog, CAST(10 * floor(CAST(s.glat AS DOUBLE) / 10) AS INTEGER) AS lo, count(*) AS n_sources, "
    "count(*) FILTER (WHERE status = 'matched') AS n_matched, "
    "count(*) FILTER (WHERE status = 'matched') / count(*) AS rate "
    "FROM (" + _STATUS + ") st JOIN (" + _SOURCES + ") s USING (id) "
    "WHERE s.glat IS NOT NULL AND status <> 'no_position' GROUP BY 1, 2"
)

ENRICH_ALL = (
    "SELECT catalog, count(*) FILTER (WHERE status <> 'no_position') AS sources, "
    "count(*) FILTER (WHERE status = 'matched') AS matched, "
    "count(*) FILTER (WHERE status = 'no_data') AS no_data FROM (" + _STATUS + ") GROUP BY 1"
)

MULTI_CATALOG_SED = (
    "SELECT s.designation, s.w1mpro, s.w4mpro, s.k_m_2mass, h.Plx, h.Hpmag, u.Bmag, u.Vmag, u.gmag, "
    "u.rmag, u.imag, a.FUV, a.NUV, m.BTmag, m.VTmag, i.r, i.i, i.ha, "
    "CAST((h.designation IS NOT NULL)::INT + (u.designation IS NOT NULL)::INT + "
    "(a.designation IS NOT NULL)::INT + (m.designation IS NOT NULL)::INT + "
    "(i.designation IS NOT NULL)::INT AS INTEGER) AS n_catalogs "
    "FROM (" + _SOURCES + ") s "
    "LEFT JOIN (" + enrich_sql("hip") + ") h USING (designation) "
    "LEFT JOIN (" + enrich_sql("urat") + ") u USING (designation) "
    "LEFT JOIN (" + enrich_sql("ais") + ") a USING (designation) "
    "LEFT JOIN (" + enrich_sql("hip_main") + ") m USING (designation) "
    "LEFT JOIN (" + enrich_sql("iphas") + ") i USING (designation)"
)

HIGH_PROPER_MOTION_SOURCES = (
    "SELECT designation, pmRA, pmDE, sqrt(pmRA ^ 2 + pmDE ^ 2) AS pm_total FROM (" + enrich_sql("urat")
    + ") WHERE pmRA IS NOT NULL AND pmDE IS NOT NULL AND sqrt(pmRA ^ 2 + pmDE ^ 2) > 25"
)

SOURCES_PER_LATITUDE_BAND = (
    "SELECT CAST(least(5 * floor(CAST(glat AS DOUBLE) / 5), 85) AS INTEGER) AS lo, count(*) AS n_sources, "
    "count(*) FILTER (WHERE designation IN (SELECT designation FROM (" + SELECT_EXCESS_CANDIDATES + "))) "
    "AS n_excess FROM (" + _SOURCES + ") WHERE glat IS NOT NULL GROUP BY 1"
)

ORPHAN_SUBJECTS = (
    "WITH s AS (" + INGEST_SUBJECTS + "), src AS (" + _SOURCES + "), "
    "excl AS (SELECT designation FROM (" + _FIRST + ") WHERE designation IN "
    "(SELECT designation FROM (" + EXCLUSION_NAMES + "))) "
    "SELECT line_id, ddid, wise_id, CASE WHEN wise_id IN (SELECT designation FROM excl) "
    "THEN 'excluded' ELSE 'unknown' END AS status FROM s "
    "WHERE wise_id IS NOT NULL AND wise_id NOT IN (SELECT designation FROM src)"
)

_THUMB = ("CASE WHEN {x} IS NULL THEN NULL WHEN starts_with(" + strip("{x}") + ", 'http') THEN "
          "'<a href=\"' || {e} || '\" target=\"_blank\"><img width=\"100\" src=\"' || {e} || '\"></a>' "
          "ELSE {r} END")


def _escape(x: str) -> str:
    return (f"replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
            f"'\"', '&quot;')")


def thumbnail_sql(x: str) -> str:
    return _THUMB.replace("{e}", _escape(strip(x))).replace("{r}", _escape(x)).replace("{x}", x)


SUBJECT_THUMBNAILS = (
    "SELECT line_id, ddid, " + thumbnail_sql("im_2massj") + " AS j_html, "
    + thumbnail_sql("im_2massk") + " AS k_html FROM (" + INGEST_SUBJECTS + ")"
)

SUBJECT_FIRST_VOTE_LATENCY = (
    "WITH c AS (SELECT json_extract_string(j, '$._id.\"$oid\"') AS ddid, "
    "min(TRY_CAST(json_extract_string(j, '$.created_at.\"$date\"') AS TIMESTAMP)) AS created "
    "FROM (" + _SUBJECT_REASON + ") WHERE reason IS NULL GROUP BY 1), "
    "v AS (SELECT vote_id, ddid, min(created_at) AS t FROM (" + _VALID_VOTES + ") "
    "WHERE vote_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY ddid ORDER BY t, vote_id) AS rn FROM v) "
    "SELECT ddid, count(*) AS n_votes, "
    "(epoch_us(min(t)) - epoch_us(any_value(created))) / 3600000000.0 AS hours_to_first, "
    "(epoch_us(max(CASE WHEN rn = 10 THEN t END)) - epoch_us(any_value(created))) / 3600000000.0 AS hours_to_tenth "
    "FROM r JOIN c USING (ddid) WHERE created IS NOT NULL GROUP BY ddid"
)

NEAREST_NEIGHBOR_SOURCES = (
    "WITH s AS (SELECT id, designation, CAST(ra AS DOUBLE) AS ra, CAST(dec AS DOUBLE) AS dec FROM ("
    + _SOURCES + ") WHERE ra IS NOT NULL AND dec IS NOT NULL), "
    "p AS (SELECT a.designation, b.designation AS neighbor, 2 * asin(least(1, sqrt(pow(sin(radians(b.dec - a.dec) / 2), 2) "
    "+ cos(radians(a.dec)) * cos(radians(b.dec)) * pow(sin(radians(b.ra - a.ra) / 2), 2)))) * 206264.80624709636 AS sep "
    "FROM s a JOIN s b ON a.id <> b.id AND abs(a.dec - b.dec) <= 0.084) "
    "SELECT designation, arg_min(neighbor, (sep, neighbor)) AS neighbor, round(min(sep), 6) AS sep_arcsec, "
    "count(*) AS n_within FROM p WHERE sep <= 300 GROUP BY 1"
)

LABEL_COLOR_PROFILE = (
    "WITH cons AS (" + SUBJECT_CONSENSUS + "), "
    "p AS (SELECT DISTINCT s.ddid, s.wise_id AS designation FROM (" + INGEST_SUBJECTS + ") s "
    "WHERE s.wise_id IS NOT NULL), "
    "j AS (SELECT cons.label, p.ddid, p.designation, src.w1mpro - src.w4mpro AS c FROM p "
    "JOIN cons USING (ddid) JOIN (" + _SOURCES + ") src USING (designation)) "
    "SELECT label, count(*) AS n_pairs, count(DISTINCT designation) AS n_sources, avg(c) AS mean_w1_w4, "
    "median(c) AS median_w1_w4 FROM j GROUP BY label"
)

CANDIDATE_VOTE_SUMMARY = (
    "WITH c AS (" + SELECT_EXCESS_CANDIDATES + "), "
    "cons AS (" + SUBJECT_CONSENSUS + "), "
    "s AS (SELECT DISTINCT wise_id AS designation, ddid FROM (" + INGEST_SUBJECTS + ") WHERE wise_id IS NOT NULL), "
    "p AS (SELECT designation, count(*) AS n_subjects, arg_min(ddid, ddid) AS ddid, "
    "arg_min(label, ddid) AS consensus, arg_min(share, ddid) AS share "
    "FROM s JOIN cons USING (ddid) GROUP BY 1) "
    "SELECT c.designation, c.excess_sigma, c.ext_flg, coalesce(p.n_subjects, 0) AS n_subjects, "
    "p.ddid, p.consensus, p.share FROM c LEFT JOIN p USING (designation) "
    "WHERE c.designation IN (SELECT designation FROM (" + _SOURCES + "))"
)

FIT_PHOTOSPHERE_EXCESS = (
    "WITH src AS (SELECT * FROM (" + _SOURCES + ") WHERE "
    + " AND ".join(f"isfinite({m}) AND isfinite({e}) AND {e} > 0" for m, e in (
        ("j_m_2mass", "j_msig_2mass"), ("h_m_2mass", "h_msig_2mass"), ("k_m_2mass", "k_msig_2mass"),
        ("w1mpro", "w1sigmpro")))
    + "), band AS (SELECT * FROM (VALUES ('J', 1.235, 1594), ('H', 1.662, 1024), ('K', 2.159, 666.7), "
    "('W1', 3.4, 309.54), ('W4', 22.0, 8.363)) v(band, l, f)), "
    "star AS (SELECT t, band, -2.5 * log10(pow(l::DOUBLE, -3) / (exp(14387.77::DOUBLE / (l * t)) - 1) / f) AS s "
    "FROM band, (SELECT unnest(generate_series(2000, 20000, 100)) AS t)), "
    "seen AS (SELECT designation, 'J' AS band, j_m_2mass AS m, j_msig_2mass AS e FROM src "
    "UNION ALL SELECT designation, 'H', h_m_2mass, h_msig_2mass FROM src "
    "UNION ALL SELECT designation, 'K', k_m_2mass, k_msig_2mass FROM src "
    "UNION ALL SELECT designation, 'W1', w1mpro, w1sigmpro FROM src), "
    "bright AS (SELECT designation, t, sum((m - s) / (e * e)) / sum(1 / (e * e)) AS c "
    "FROM seen JOIN star USING (band) GROUP BY 1, 2), "
    "fit AS (SELECT designation, t, c, sum(pow((m - s - c) / e, 2)) AS chi2 "
    "FROM seen JOIN star USING (band) JOIN bright USING (designation, t) GROUP BY 1, 2, 3), "
    "best AS (SELECT * FROM fit QUALIFY row_number() OVER (PARTITION BY designation ORDER BY chi2, t) = 1) "
    "SELECT designation, t AS temperature, chi2, c + s - w4mpro AS w4_excess "
    "FROM best JOIN src USING (designation) JOIN star USING (t) WHERE band = 'W4'"
)

SOURCES = _SOURCES
FIRST_LINES = _FIRST
POSITION_COLUMNS = _POS
PHOTOMETRY_COLUMNS = _PHOT


def pairs_sql(catalog: str, sources: str = _SOURCES) -> str:
    """Source/catalog pairs within one arcsecond, for any source query."""
    return _pairs(catalog).replace("FROM (" + _SOURCES + ") s", "FROM (" + sources + ") s")


def _separation(ra1: str, dec1: str, ra2: str, dec2: str) -> str:
    """Great-circle separation in degrees of positions in degrees."""
    half = lambda a, b: f"pow(sin(radians(({a}) - ({b})) / 2), 2)"
    return (f"2 * degrees(asin(least(1, sqrt({half(dec1, dec2)} "
            f"+ cos(radians({dec1})) * cos(radians({dec2})) * {half(ra1, ra2)}))))")


_PLACED = ("SELECT designation, CAST(ra AS DOUBLE) AS ra, CAST(dec AS DOUBLE) AS dec FROM (" + _SOURCES + ") "
           "WHERE ra IS NOT NULL AND dec IS NOT NULL")

_URAT_PLACED = ("SELECT row_id, _RAJ2000 AS r, _DEJ2000 AS d FROM stage_urat "
                "WHERE isfinite(_RAJ2000) AND isfinite(_DEJ2000)")

# Motion by spherical trigonometry: the star goes ``way`` degrees in the direction ``turn``, east of north.
MATCH_MOVING_SOURCES = (
    "WITH s AS MATERIALIZED (" + _PLACED + "), c AS (" + " UNION ALL ".join(
        f"SELECT '{name}' AS catalog, row_id, _RAJ2000 AS r, _DEJ2000 AS d, "
        + ", ".join(f"CASE WHEN isfinite({c}) THEN {c} ELSE 0 END * 10.5 / 3600000 AS {a}" for c, a in
                    (("pmRA", "e"), ("pmDE", "n"))) + f" FROM stage_{name}" for name in ("hip", "urat"))
    + "), w AS (SELECT *, sqrt(e * e + n * n) AS way, atan2(e, n) AS turn FROM c WHERE isfinite(r) AND isfinite(d)), "
    "m AS (SELECT *, degrees(asin(greatest(-1, least(1, sin(radians(d)) * cos(radians(way)) "
    "+ cos(radians(d)) * sin(radians(way)) * cos(turn))))) AS d2 FROM w), "
    "t AS MATERIALIZED (SELECT *, r + degrees(atan2(sin(turn) * sin(radians(way)) * cos(radians(d)), "
    "cos(radians(way)) - sin(radians(d)) * sin(radians(d2)))) AS r2 FROM m), "
    "p AS (SELECT designation, catalog, row_id, round(3600 * " + _separation("ra", "dec", "r2", "d2") + ", 6) AS sep, "
    "round(3600 * " + _separation("ra", "dec", "r", "d") + ", 6) AS unmoved FROM s JOIN t ON abs(dec - d2) < 0.0003 "
    "WHERE 3600 * " + _separation("ra", "dec", "r2", "d2") + " <= 1) "
    "SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY designation, catalog ORDER BY sep, row_id) = 1"
)

MATCH_PROBABILITY = (
    "WITH s AS MATERIALIZED (" + _PLACED + "), c AS MATERIALIZED (" + _URAT_PLACED + "), "
    "p AS MATERIALIZED (SELECT designation, row_id, 3600 * " + _separation("ra", "dec", "r", "d") + " AS sep "
    "FROM s JOIN c ON abs(dec - d) < 0.084), "
    "f AS (SELECT designation, (count(*) FILTER (sep > 5 AND sep <= 300) + 1) / (pi() * (300 * 300 - 25)) AS density "
    "FROM p GROUP BY 1), "
    "w AS (SELECT designation, row_id, exp(-2 * sep * sep) / (0.5 * pi() * density) AS w "
    "FROM p JOIN f USING (designation) WHERE sep <= 5) "
    "SELECT designation, row_id, w / (1 + sum(w) OVER (PARTITION BY designation)) AS p_match, "
    "1 / (1 + sum(w) OVER (PARTITION BY designation)) AS p_none FROM w"
)

SKY_PAIR_COUNTS = (
    "WITH s AS MATERIALIZED (" + _PLACED + "), "
    "p AS (SELECT round(" + _separation("a.ra", "a.dec", "b.ra", "b.dec") + ", 9) AS sep "
    "FROM s a JOIN s b ON a.designation < b.designation AND abs(a.dec - b.dec) < 5.2), "
    "e AS (SELECT CAST(range AS INTEGER) AS bin, 0.01::DOUBLE * pow(2, range) AS up, "
    "CASE WHEN range > 0 THEN up / 2 ELSE -1 END AS low FROM range(10)), "
    "n AS (SELECT bin, up, greatest(low, 0) AS low, count(sep) AS n_pairs FROM e LEFT JOIN p ON sep > low AND sep <= up "
    "GROUP BY ALL), "
    "x AS (SELECT *, (SELECT count(*) * (count(*) - 1) / 2 FROM s) "
    "* (pow(sin(radians(up) / 2), 2) - pow(sin(radians(low) / 2), 2)) AS expected FROM n) "
    "SELECT bin, up AS upper_deg, n_pairs, expected, CASE WHEN expected > 0 THEN n_pairs / expected - 1 END FROM x"
)

REVIEWS_AS_OF_CONSENSUS = (
    "WITH n AS (SELECT DISTINCT ddid, wise_id AS designation FROM (" + INGEST_SUBJECTS + ")), "
    "v AS MATERIALIZED (SELECT DISTINCT designation, vote_id, classified_as AS given, received_at FROM (" + _LABELS + ") "
    "JOIN (SELECT line_id, received_at FROM vote_docs) USING (line_id) JOIN n USING (ddid) "
    "WHERE vote_id IS NOT NULL AND classified_as IS NOT NULL), "
    "k AS MATERIALIZED (SELECT r.vote_id, v.vote_id AS known, given FROM review_votes r "
    "JOIN v ON r.designation = v.designation AND v.received_at <= r.voted_at), "
    "b AS (SELECT vote_id, given, count(DISTINCT known) AS n_votes FROM k GROUP BY 1, 2 "
    "QUALIFY row_number() OVER (PARTITION BY vote_id ORDER BY count(DISTINCT known) DESC, given) = 1), "
    "t AS (SELECT vote_id, count(DISTINCT known) AS n_known FROM k GROUP BY 1) "
    "SELECT vote_id, designation, label, given AS consensus, coalesce(n_votes, 0), coalesce(n_known, 0) "
    "FROM review_votes LEFT JOIN b USING (vote_id) LEFT JOIN t USING (vote_id)"
)

VOTER_SESSIONS = (
    "WITH v AS (SELECT user_name, vote_id, min(created_at) AS t FROM (" + _VALID_VOTES + ") "
    "WHERE user_name IS NOT NULL AND vote_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2), "
    "g AS (SELECT *, coalesce(t - lag(t) OVER u >= INTERVAL 30 MINUTE, true) AS opens FROM v "
    "WINDOW u AS (PARTITION BY user_name ORDER BY t, vote_id)), "
    "s AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY t, vote_id) AS sitting FROM g) "
    "SELECT user_name, min(t), max(t), count(*), CASE WHEN count(*) > 1 "
    "THEN (epoch_us(max(t)) - epoch_us(min(t))) / 1e6 / (count(*) - 1) END FROM s GROUP BY user_name, sitting"
)

ORACLES = {
    "build_source_catalog": BUILD_SOURCE_CATALOG,
    "clean_source_rows": CLEAN_SOURCE_ROWS,
    "duplicate_designations": DUPLICATE_DESIGNATIONS,
    "exclusion_names": EXCLUSION_NAMES,
    "exclusion_list_audit": EXCLUSION_LIST_AUDIT,
    "exclusion_overlap": EXCLUSION_OVERLAP,
    "assign_source_ids": ASSIGN_SOURCE_IDS,
    "ingest_subjects": INGEST_SUBJECTS,
    "subject_rejects": SUBJECT_REJECTS,
    "ingest_votes": INGEST_VOTES,
    "vote_rejects": VOTE_REJECTS,
    "label_counts_per_subject": LABEL_COUNTS_PER_SUBJECT,
    "label_vocabulary": LABEL_VOCABULARY,
    "subject_consensus": SUBJECT_CONSENSUS,
    "voter_activity": VOTER_ACTIVITY,
    "top_voters": TOP_VOTERS,
    "daily_vote_counts": DAILY_VOTE_COUNTS,
    "late_vote_report": LATE_VOTE_REPORT,
    "orphan_votes": ORPHAN_VOTES,
    "subject_state_counts": SUBJECT_STATE_COUNTS,
    "duplicate_vote_exports": DUPLICATE_VOTE_EXPORTS,
    "source_colors": SOURCE_COLORS,
    "select_excess_candidates": SELECT_EXCESS_CANDIDATES,
    "band_exclusions": BAND_EXCLUSIONS,
    "sky_density_grid": SKY_DENSITY_GRID,
    "band_magnitude_stats": BAND_MAGNITUDE_STATS,
    "source_sed_long": SOURCE_SED_LONG,
    "multi_subject_sources": MULTI_SUBJECT_SOURCES,
    "cone_join_pairs": CONE_JOIN_PAIRS,
    "best_match_urat": BEST_MATCH_URAT,
    "enrich_urat": ENRICH_URAT,
    "composite_report": COMPOSITE_REPORT,
    "source_label_summary": SOURCE_LABEL_SUMMARY,
    "dedupe_staged_catalog": DEDUPE_STAGED_CATALOG,
    "candidate_vote_summary": CANDIDATE_VOTE_SUMMARY,
    "enrich_hip": enrich_sql("hip"),
    "enrich_ais": enrich_sql("ais"),
    "enrich_hip_main": enrich_sql("hip_main"),
    "enrich_iphas": enrich_sql("iphas"),
    "match_status": MATCH_STATUS,
    "match_rate_by_latitude": MATCH_RATE_BY_LATITUDE,
    "enrich_all": ENRICH_ALL,
    "multi_catalog_sed": MULTI_CATALOG_SED,
    "high_proper_motion_sources": HIGH_PROPER_MOTION_SOURCES,
    "sources_per_latitude_band": SOURCES_PER_LATITUDE_BAND,
    "orphan_subjects": ORPHAN_SUBJECTS,
    "subject_thumbnails": SUBJECT_THUMBNAILS,
    "subject_first_vote_latency": SUBJECT_FIRST_VOTE_LATENCY,
    "nearest_neighbor_sources": NEAREST_NEIGHBOR_SOURCES,
    "composite_report_case_insensitive": COMPOSITE_REPORT_CASE_INSENSITIVE,
    "label_color_profile": LABEL_COLOR_PROFILE,
    "fit_photosphere_excess": FIT_PHOTOSPHERE_EXCESS,
    "match_moving_sources": MATCH_MOVING_SOURCES,
    "match_probability": MATCH_PROBABILITY,
    "sky_pair_counts": SKY_PAIR_COUNTS,
    "reviews_as_of_consensus": REVIEWS_AS_OF_CONSENSUS,
    "voter_sessions": VOTER_SESSIONS,
}
