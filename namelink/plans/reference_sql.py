"""Reference SQL (DuckDB dialect) stating what each linkage job returns.

These are independent, declarative restatements of the rules, written against
the raw tables (``roster``, ``deeds``, ``shard_manifest``, ``word_vectors``)
registered as views.  The test suite runs them in DuckDB and compares the
results with the Spark jobs.  Shared steps are CTE fragments composed into one
self-contained statement per job.
"""

from __future__ import annotations

# Unicode white space (Python's str.isspace set) as an RE2 character class.
_WS = r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _any(x: str, markers, fn: str) -> str:
    tests = " OR ".join(f"{fn}({x}, '{m}')" for m in markers)
    return f"coalesce(({tests}), false)"


_ROSTER_ORG = (" LLC", " TRUST", " MGMT", " Team", " INC")
_SELLER_SUFFIX = (" LLC", " TRUST ", " MGMT", " TRUST 2", " INC", " MTG", " LOANS")
_SELLER_SUFFIX_SHORT = (" LLC", " TRUST ", " MGMT", " TRUST 2")
_OWNER1 = ("COUNTY", " LLC", " TRUST ", " MGMT", " TRUST 2")
_OWNER2 = ("COUNTY", " MTG", " LOANS", " LLC", " TRUST ", " MGMT", " TRUST 2")


def _NOPER(x: str) -> str:
    return _strip(f"replace({x}, '.', '')")


ROSTER_CTES = f"""
roster_distinct AS (SELECT DISTINCT obs_manager, managername, lastname_only, fund_state FROM roster),
roster_clean AS (
  SELECT * FROM roster_distinct
  WHERE managername IS NOT NULL AND managername <> '1'
    AND NOT {_any('managername', _ROSTER_ORG, 'contains')}),
roster_tok AS (
  SELECT *, string_split(managername, ' ') AS t,
         len(string_split(managername, ' ')) AS n,
         length({_NOPER("string_split(managername, ' ')[1]")}) = 1 AS ini
  FROM roster_clean),
roster_parsed AS (
  SELECT obs_manager, managername, lastname_only, fund_state,
    CASE WHEN n = 1 THEN '' WHEN n = 2 AND ini THEN '' WHEN ini THEN {_strip('t[2]')} ELSE {_strip('t[1]')} END
      AS managerfirstname,
    CASE WHEN n IN (2, 3) AND ini THEN {_NOPER('t[1]')} WHEN n = 3 THEN {_NOPER('t[2]')} ELSE '' END
      AS managermiddlename,
    {_strip('t[n]')} AS managerlastname
  FROM roster_tok)"""

DEDUP_CTES = """
deeds_conformed AS (
  SELECT record_number, sellerlastname, sellerfirstname, sellername1, sellername2,
         owner1lastname_cl AS owner1lastname, owner1firstnamemi_cl AS owner1firstnamemi,
         owner2lastname, owner2firstnamemi, source_file, source_row,
         array_to_string(regexp_extract_all(source_file, '[0-9]+'), '_') AS file_name
  FROM deeds),
deeds_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, owner1lastname, owner1firstnamemi, owner2lastname, owner2firstnamemi,
                   sellerlastname, sellerfirstname, sellername1, sellername2
      ORDER BY source_row, record_number) AS rn
    FROM deeds_conformed) WHERE rn = 1)"""


def _seller_keep(strict: bool) -> str:
    s = f"""NOT {_any('sellername1', ['COUNTY'], 'contains')}
    AND NOT (sellername2 IS NULL AND {_any('sellername1', _SELLER_SUFFIX, 'ends_with')})
    AND NOT coalesce(sellername1 = '', false)
    AND NOT (sellername1 IS NULL AND sellername2 IS NULL)"""
    if strict:
        s += f"\n    AND NOT (sellername1 IS NULL AND {_any('sellername2', _SELLER_SUFFIX_SHORT, 'ends_with')})"
    return s


def _sellers_cte(name: str, strict: bool) -> str:
    return f"""
{name} AS (
  SELECT source_file, file_name, record_number, 'seller' AS role,
         sellerlastname AS last_name, sellerfirstname AS first_name,
         coalesce(CASE WHEN len(string_split(total_name, ' ')) > 2
                       THEN {_strip("string_split(total_name, ' ')[3]")} END, '') AS mid_name,
         total_name, sellername2
  FROM (SELECT *, split_part(sellername1, '&', 1) AS total_name FROM deeds_dedup)
  WHERE {_seller_keep(strict)}
    AND NOT (sellerlastname IS NULL AND sellerfirstname IS NULL))"""


def _owner_select(k: int) -> str:
    f = f"owner{k}firstnamemi"
    mid = f"coalesce(CASE WHEN position(' ' IN {f}) > 0 THEN substr({f}, position(' ' IN {f}) + 1) END, '')"
    return f"""
  SELECT source_file, file_name, record_number, 'owner{k}' AS role, owner{k}lastname AS last_name,
         coalesce(list_filter(string_split({f}, ' '),
                              lambda x: NOT (length(x) = 1 AND contains({mid}, x)))[1], {f}) AS first_name,
         {mid} AS mid_name, '' AS total_name
  FROM owners_kept WHERE NOT (owner{k}lastname IS NULL AND {f} IS NULL)"""


OWNER_CTES = f"""
owners_kept AS (
  SELECT * FROM deeds_dedup
  WHERE NOT (owner2lastname IS NULL AND {_any('owner1lastname', _OWNER1, 'contains')})
    AND NOT (owner1lastname IS NULL AND {_any('owner2lastname', _OWNER2, 'contains')})
    AND NOT (owner1lastname IS NULL AND owner2lastname IS NULL
             AND owner1firstnamemi IS NULL AND owner2firstnamemi IS NULL)),
owner_party AS ({_owner_select(1)}
  UNION ALL {_owner_select(2)})"""

_LINK_SELECT = """
  SELECT r.obs_manager, r.managername, r.lastname_only, r.fund_state, r.managerfirstname,
         r.managermiddlename, r.managerlastname, p.record_number, p.last_name, p.first_name,
         p.mid_name, p.total_name,
         CAST(CASE WHEN p.first_name = r.managerfirstname AND p.mid_name = r.managermiddlename THEN 1
              WHEN p.first_name = r.managerfirstname THEN 2 ELSE 3 END AS INTEGER) AS Scoring,
         p.role AS sellerORowner, p.source_file, p.file_name
  FROM roster_parsed r JOIN (
    SELECT source_file, file_name, record_number, role, last_name, first_name, mid_name, total_name
    FROM {sellers}
    UNION ALL
    SELECT source_file, file_name, record_number, role, last_name, first_name, mid_name, total_name
    FROM owner_party) p
  ON p.last_name = r.managerlastname AND p.last_name IS NOT NULL AND p.last_name <> ''"""

LINK_CTES = (
    "WITH"
    + ROSTER_CTES
    + ","
    + DEDUP_CTES
    + ","
    + _sellers_cte("seller_party", False)
    + ","
    + _sellers_cte("seller_party_strict", True)
    + ","
    + OWNER_CTES
    + ",\nlink_scored AS ("
    + _LINK_SELECT.format(sellers="seller_party")
    + ")"
)


def with_links(body: str) -> str:
    """A full statement: the linkage CTEs followed by ``body``."""
    return LINK_CTES + "\n" + body


INGEST_ROSTER_SQL = "WITH" + ROSTER_CTES + "\nSELECT * FROM roster_distinct"
CLEAN_ROSTER_SQL = "WITH" + ROSTER_CTES + "\nSELECT * FROM roster_clean"
PARSE_ROSTER_NAMES_SQL = "WITH" + ROSTER_CTES + "\nSELECT * FROM roster_parsed"
INGEST_DEED_SHARDS_SQL = "WITH" + DEDUP_CTES + "\nSELECT * FROM deeds_conformed"
DEDUP_DEEDS_PER_SHARD_SQL = "WITH" + DEDUP_CTES + "\nSELECT * FROM deeds_dedup"
SELLER_PARTIES_SQL = with_links(
    "SELECT source_file, record_number, last_name, first_name, mid_name, total_name, sellername2 FROM seller_party"
)
SELLER_PARTIES_STRICT_SQL = with_links(
    "SELECT source_file, record_number, last_name, first_name, mid_name, total_name, sellername2"
    " FROM seller_party_strict"
)
OWNER_PARTIES_SQL = with_links(
    "SELECT source_file, record_number, role, last_name, first_name, mid_name FROM owner_party"
)
LINK_SCORED_SQL = with_links("SELECT * FROM link_scored")

# --- reports over the scored links -------------------------------------------

MATCH_FUNNEL_SQL = with_links("""
SELECT source_file, sellerORowner,
       count(DISTINCT obs_manager) AS managers_last,
       count(DISTINCT CASE WHEN Scoring <= 2 THEN obs_manager END) AS managers_last_first,
       count(DISTINCT CASE WHEN Scoring = 1 THEN obs_manager END) AS managers_full
FROM link_scored GROUP BY source_file, sellerORowner""")

SCORE_HISTOGRAM_SQL = with_links("""
SELECT source_file, Scoring, count(*) AS link_rows FROM link_scored
WHERE sellerORowner = 'owner2' GROUP BY source_file, Scoring""")

LINK_COVERAGE_SQL = with_links("""
SELECT source_file, count(DISTINCT obs_manager) AS managers, count(DISTINCT record_number) AS records
FROM link_scored GROUP BY source_file
UNION ALL
SELECT NULL, count(DISTINCT obs_manager), count(DISTINCT record_number) FROM link_scored""")

MANAGERS_PER_TIER_SQL = with_links("""
SELECT count(DISTINCT obs_manager) AS managers,
       count(DISTINCT CASE WHEN Scoring = 1 THEN obs_manager END) AS tier1,
       count(DISTINCT CASE WHEN Scoring = 2 THEN obs_manager END) AS tier2,
       count(DISTINCT CASE WHEN Scoring = 3 THEN obs_manager END) AS tier3
FROM link_scored""")

MANAGERS_BY_FILE_AND_SCORE_SQL = with_links("""
SELECT file_name, Scoring, count(DISTINCT obs_manager) AS Counts FROM link_scored
WHERE file_name IS NOT NULL AND Scoring IS NOT NULL AND obs_manager IS NOT NULL
GROUP BY file_name, Scoring""")

MANAGERS_BY_SCORE_SQL = with_links("""
SELECT Scoring, count(DISTINCT obs_manager) AS Counts FROM link_scored
WHERE Scoring IS NOT NULL AND obs_manager IS NOT NULL GROUP BY Scoring""")

LINKS_WITH_GROUP_COUNT_SQL = with_links("""
SELECT obs_manager, Scoring, file_name,
       count(obs_manager) OVER (PARTITION BY file_name, Scoring) AS Counts
FROM (SELECT DISTINCT obs_manager, Scoring, file_name FROM link_scored)""")

NUMBERED_LINKS_SQL = with_links("""
SELECT obs_manager, record_number, sellerORowner, source_file, Scoring,
       row_number() OVER (PARTITION BY source_file ORDER BY obs_manager, record_number, sellerORowner) - 1
         AS row_index
FROM link_scored""")

SORTED_LINKS_SQL = with_links("""
SELECT source_file, obs_manager, record_number, sellerORowner, Scoring, managername, total_name, file_name
FROM link_scored ORDER BY source_file, obs_manager NULLS LAST, record_number, sellerORowner""")

MANAGER_BEST_SCORE_SQL = with_links("""
SELECT obs_manager, min(Scoring) AS best_score, count(*) AS links,
       count(DISTINCT (source_file, record_number)) AS records,
       count(*) FILTER (WHERE sellerORowner = 'seller') AS seller_links,
       count(*) FILTER (WHERE sellerORowner IN ('owner1', 'owner2')) AS owner_links
FROM link_scored GROUP BY obs_manager""")

SCORE_BY_ROLE_COUNTS_SQL = with_links("""
SELECT sellerORowner, Scoring, count(*) AS link_rows, count(DISTINCT obs_manager) AS managers,
       count(DISTINCT (source_file, record_number)) AS records
FROM link_scored GROUP BY sellerORowner, Scoring""")

AMBIGUOUS_RECORDS_SQL = with_links("""
SELECT source_file, record_number, sellerORowner, CAST(count(DISTINCT obs_manager) AS INTEGER) AS managers,
       list_sort(list(DISTINCT obs_manager)) AS obs_managers
FROM link_scored WHERE Scoring = 1
GROUP BY source_file, record_number, sellerORowner HAVING count(DISTINCT obs_manager) >= 2""")

MATCHED_NAME_PAIRS_SQL = with_links("""
SELECT DISTINCT managername, total_name FROM link_scored
WHERE sellerORowner = 'seller' AND Scoring <= 2""")

FIRST_LAST_MATCHES_SQL = with_links("""
SELECT * EXCLUDE (lastname_only, fund_state) FROM link_scored WHERE Scoring IN (1, 2)""")

MANAGERS_WITHOUT_LINKS_SQL = with_links("""
SELECT obs_manager, managername, managerlastname,
       CASE WHEN managerlastname = '' THEN 'blank_surname' ELSE 'no_surname_match' END AS reason
FROM roster_parsed WHERE obs_manager NOT IN (SELECT obs_manager FROM link_scored)""")

_CANDIDATE_VOLUME = """
SELECT p.surname, p.party_rows, r.roster_rows, p.party_rows * r.roster_rows AS candidate_pairs
FROM (SELECT last_name AS surname, count(*) AS party_rows FROM (
        SELECT last_name FROM seller_party UNION ALL SELECT last_name FROM owner_party)
      WHERE last_name IS NOT NULL AND last_name <> '' GROUP BY last_name) p
JOIN (SELECT managerlastname AS surname, count(*) AS roster_rows FROM roster_parsed GROUP BY 1) r
  ON p.surname = r.surname"""

CANDIDATE_VOLUME_BY_SURNAME_SQL = with_links(_CANDIDATE_VOLUME)

TOP_SURNAMES_BY_CANDIDATES_SQL = with_links(f"""
SELECT CAST(row_number() OVER (ORDER BY candidate_pairs DESC, surname) AS INTEGER) AS rank,
       surname, party_rows, roster_rows, candidate_pairs
FROM ({_CANDIDATE_VOLUME}) ORDER BY candidate_pairs DESC, surname LIMIT 20""")

FULL_NAME_MATCHES_SQL = with_links("""
SELECT r.obs_manager, r.managername, d.record_number, d.source_file
FROM roster_parsed r JOIN deeds_dedup d ON d.sellername1 = r.managername""")

FULL_NAME_MATCHES_SELLER2_SQL = with_links("""
SELECT r.obs_manager, r.managername, d.record_number, d.source_file
FROM roster_parsed r JOIN deeds_dedup d ON d.sellername2 = r.managername""")

ROSTER_DUPLICATE_NAMES_SQL = "WITH" + ROSTER_CTES + """
SELECT managerfirstname, managermiddlename, managerlastname,
       CAST(count(DISTINCT obs_manager) AS INTEGER) AS managers,
       list_sort(list(DISTINCT obs_manager)) AS obs_managers
FROM roster_parsed GROUP BY 1, 2, 3 HAVING count(DISTINCT obs_manager) >= 2"""

COLLAPSE_RARE_VALUES_SQL = "WITH" + ROSTER_CTES + """
SELECT obs_manager, fund_state,
       CASE WHEN fund_state IS NULL THEN NULL
            WHEN (SELECT count(*) FROM roster_distinct x WHERE x.fund_state = r.fund_state)
                 > 0.5 * (SELECT count(fund_state) FROM roster_distinct) THEN fund_state
            ELSE 'other' END AS fund_state_collapsed
FROM roster_distinct r"""

SECOND_SELLERS_SQL = with_links(f"""
SELECT source_file, record_number, sellerlastname, sellerfirstname, total_name,
       coalesce(CASE WHEN len(string_split(total_name, ' ')) > 2
                     THEN {_strip("string_split(total_name, ' ')[3]")} END, '') AS mid_name,
       sellername2
FROM (SELECT *, split_part(sellername1, '&', 1) AS total_name FROM deeds_dedup)
WHERE {_seller_keep(False)} AND sellername2 IS NOT NULL""")

_REQUIRED = (
    "record_number", "sellerlastname", "sellerfirstname", "sellername1", "sellername2", "owner1lastname_cl",
    "owner1firstnamemi_cl", "owner2lastname", "owner2firstnamemi", "valid_longitude", "valid_latitude",
    "valid_mailadd",
)
_REQUIRED_LIST = "[" + ", ".join(f"'{c}'" for c in _REQUIRED) + "]"

QUARANTINE_CTE = f"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY arrived_at DESC, delivery_id DESC) AS rn
    FROM shard_manifest) WHERE rn = 1),
present AS (SELECT source_file, count(DISTINCT source_row) AS present_rows FROM deeds GROUP BY 1),
checked AS (
  SELECT l.source_file, l.declared_rows, coalesce(p.present_rows, 0) AS present_rows,
         list_filter({_REQUIRED_LIST}, lambda c: NOT list_contains(l.column_names, c)) AS missing
  FROM latest l LEFT JOIN present p ON p.source_file = l.source_file),
quarantine AS (
  SELECT source_file,
         CASE WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'row_count_mismatch' END AS reason,
         CASE WHEN len(missing) > 0 THEN missing ELSE []::VARCHAR[] END AS missing_columns,
         declared_rows, present_rows
  FROM checked
  WHERE len(missing) > 0 OR (declared_rows IS NOT NULL AND declared_rows <> present_rows))"""

QUARANTINE_BAD_SHARDS_SQL = "WITH" + QUARANTINE_CTE + "\nSELECT * FROM quarantine"

SHARD_ARRIVAL_LATENESS_SQL = """
SELECT m.delivery_id, m.source_file, m.arrived_at,
       EXISTS (SELECT 1 FROM shard_manifest o WHERE o.source_file = m.source_file
               AND (o.arrived_at < m.arrived_at OR (o.arrived_at = m.arrived_at AND o.delivery_id < m.delivery_id)))
         AS redelivery,
       e.earliest IS NOT NULL AS late,
       CASE WHEN e.earliest IS NOT NULL
            THEN (epoch_us(m.arrived_at) - epoch_us(e.earliest)) / 86400e6 END AS days_behind
FROM shard_manifest m
LEFT JOIN LATERAL (SELECT min(o.arrived_at) AS earliest FROM shard_manifest o
                   WHERE o.source_file > m.source_file AND o.arrived_at < m.arrived_at) e ON e.earliest IS NOT NULL"""

SHARD_OVERLAP_SQL = with_links("""
SELECT sellerlastname, sellerfirstname, sellername1, sellername2, owner1lastname, owner1firstnamemi,
       owner2lastname, owner2firstnamemi,
       CAST(count(DISTINCT source_file) AS INTEGER) AS file_count,
       list_sort(list(DISTINCT source_file)) AS source_files
FROM deeds_dedup
GROUP BY ALL HAVING count(DISTINCT source_file) >= 2""")

FILE_TAG_COLLISIONS_SQL = """
SELECT file_name, CAST(count(*) AS INTEGER) AS file_count, list_sort(list(source_file)) AS source_files,
       sum(rows) AS rows
FROM (SELECT source_file, array_to_string(regexp_extract_all(source_file, '[0-9]+'), '_') AS file_name,
             count(*) AS rows FROM deeds GROUP BY source_file)
GROUP BY file_name HAVING count(*) >= 2"""

_PROFILE_COLUMNS = (
    "sellerlastname", "sellerfirstname", "sellername1", "sellername2", "owner1lastname_cl",
    "owner1firstnamemi_cl", "owner2lastname", "owner2firstnamemi",
)

BLANK_VS_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT source_file, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} = '') AS blanks,
       count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^{_WS}|{_WS}$')) AS padded
FROM deeds GROUP BY source_file"""
    for c in _PROFILE_COLUMNS
)

SELLER_NAME_DISAGREEMENTS_SQL = with_links("""
SELECT source_file, count(*) AS checked,
       count(*) FILTER (WHERE sellerlastname <> split_part(sellername1, ' ', 1)) AS disagree
FROM deeds_dedup
WHERE sellerlastname IS NOT NULL AND sellerlastname <> '' AND sellername1 IS NOT NULL AND sellername1 <> ''
GROUP BY source_file""")

LINK_STRICT_SQL = (
    LINK_CTES
    + ","
    + QUARANTINE_CTE
    + ",\nlink_strict_all AS ("
    + _LINK_SELECT.format(sellers="seller_party_strict")
    + """)
SELECT * EXCLUDE (Scoring) FROM link_strict_all
WHERE Scoring = 1 AND source_file NOT IN (SELECT source_file FROM quarantine)"""
)

STAGE_ATTRITION_SQL = with_links("""
SELECT 'roster' AS stage, count(*) AS rows, 4 AS columns FROM roster
UNION ALL SELECT 'roster_distinct', count(*), 4 FROM roster_distinct
UNION ALL SELECT 'roster_clean', count(*), 4 FROM roster_clean
UNION ALL SELECT 'deeds', count(*), 14 FROM deeds
UNION ALL SELECT 'deeds_dedup', count(*), 12 FROM deeds_dedup
UNION ALL SELECT 'sellers', count(*), 7 FROM seller_party
UNION ALL SELECT 'owner1', count(*), 6 FROM owner_party WHERE role = 'owner1'
UNION ALL SELECT 'owner2', count(*), 6 FROM owner_party WHERE role = 'owner2'
UNION ALL SELECT 'links', count(*), 16 FROM link_scored""")

# --- vector matching ------------------------------------------------------------

_TOKEN_RE = "[^" + _WS[1:-1] + "]+"

_FLAGGED = f"""
flagged AS (
  SELECT obs_manager, managername, lastname_only FROM roster_distinct
  WHERE managername IS NOT NULL AND NOT {_any('managername', (' LLC', ' TRUST ', ' MGMT'), 'ends_with')}),
flagged_split AS (
  SELECT *, position(' ' IN managername) > 0 AS has_space,
         string_split(managername, ' ')[-1] AS tail
  FROM flagged),
flagged_head AS (
  SELECT *, CASE WHEN has_space THEN left(managername, length(managername) - length(tail) - 1) END AS head
  FROM flagged_split),
flagged_parsed AS (
  SELECT obs_manager, managername, lastname_only,
    CASE WHEN lastname_only = 1 THEN ''
         WHEN lastname_only = 0 AND NOT has_space THEN managername
         WHEN lastname_only = 0 AND len(string_split(head, ' ')) > 1
           THEN left(head, length(head) - length(string_split(head, ' ')[-1]) - 1)
         WHEN lastname_only = 0 THEN head ELSE '' END AS managerfirstname,
    CASE WHEN lastname_only = 1 AND has_space THEN head
         WHEN lastname_only = 0 AND has_space AND len(string_split(head, ' ')) > 1
           THEN string_split(head, ' ')[-1] ELSE '' END AS managermiddlename,
    CASE WHEN lastname_only IN (0, 1) AND has_space THEN tail
         WHEN lastname_only IN (0, 1) THEN managername ELSE '' END AS managerlastname
  FROM flagged_head)"""

_VOCAB = """
vocab_dim AS (SELECT len(vector) AS dim FROM word_vectors GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
vocab AS (
  SELECT token, CAST(vector AS DOUBLE[]) AS vector, CAST((SELECT dim FROM vocab_dim) AS INTEGER) AS dim
  FROM word_vectors
  WHERE len(vector) = (SELECT dim FROM vocab_dim)
    AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0)"""


def _embed(name: str, rows: str, key: str, text: str) -> str:
    return f"""
{name}_tok AS (
  SELECT {key} AS k, unnest(regexp_extract_all(lower({text}), '{_TOKEN_RE}')) AS tok FROM {rows}),
{name}_stat AS (
  SELECT r.{key} AS k, count(t.tok) AS n, count(v.token) AS known
  FROM {rows} r LEFT JOIN {name}_tok t ON t.k = r.{key} LEFT JOIN vocab v ON v.token = t.tok
  GROUP BY r.{key}),
{name}_sum AS (
  SELECT k, list(s ORDER BY i) AS vector FROM (
    SELECT t.k, g.i, sum(v.vector[g.i]) AS s
    FROM {name}_tok t JOIN vocab v ON v.token = t.tok
    CROSS JOIN (SELECT unnest(range(1, (SELECT dim FROM vocab_dim) + 1)) AS i) g
    GROUP BY t.k, g.i) GROUP BY k),
{name} AS (
  SELECT r.*, CASE WHEN st.n = 0 OR st.known < st.n
                   THEN list_transform(range((SELECT dim FROM vocab_dim)), lambda x: 0.0::DOUBLE)
                   ELSE sm.vector END AS vector
  FROM {rows} r JOIN {name}_stat st ON st.k = r.{key} LEFT JOIN {name}_sum sm ON sm.k = r.{key})"""


_SELLER_ROWS = f"""
seller_rows AS (
  SELECT record_number, source_file, split_part(sellername1, '&', 1) AS name FROM (
    SELECT DISTINCT record_number, source_file, sellername1, sellername2 FROM deeds)
  WHERE NOT {_any('sellername1', ['COUNTY'], 'contains')}
    AND NOT (sellername2 IS NULL AND {_any('sellername1', _SELLER_SUFFIX_SHORT, 'ends_with')})
    AND sellername1 IS NOT NULL)"""

VECTOR_CTES = (
    LINK_CTES
    + ","
    + _FLAGGED
    + ","
    + _VOCAB
    + ","
    + _SELLER_ROWS
    + ","
    + _embed("seller_vec0", "seller_rows", "record_number", "name")
    + ","
    + _embed("roster_vec0", "flagged_parsed", "obs_manager", "managername")
    + """,
seller_vec AS (
  SELECT record_number, source_file, name, vector,
         CASE WHEN len(list_filter(vector, lambda x: x <> 0)) = 0 THEN 1 ELSE 0 END AS is_empty
  FROM seller_vec0),
roster_vec AS (
  SELECT obs_manager, managername, vector,
         CASE WHEN len(list_filter(vector, lambda x: x <> 0)) = 0 THEN 1 ELSE 0 END AS is_empty
  FROM roster_vec0),
cosine AS (
  SELECT r.obs_manager, s.record_number,
         1 - list_dot_product(r.vector, s.vector)
             / (sqrt(list_dot_product(r.vector, r.vector)) * sqrt(list_dot_product(s.vector, s.vector)))
           AS distance
  FROM roster_vec r, seller_vec s WHERE r.is_empty = 0 AND s.is_empty = 0),
cosine_pairs AS (SELECT * FROM cosine WHERE distance < 0.2),
link_by_vector AS (
  SELECT r.obs_manager, r.managername,
         coalesce(list_sort(list(DISTINCT p.record_number) FILTER (WHERE p.record_number IS NOT NULL)),
                  []::BIGINT[]) AS match_records
  FROM roster_vec r LEFT JOIN cosine_pairs p ON p.obs_manager = r.obs_manager
  WHERE r.is_empty = 0 GROUP BY r.obs_manager, r.managername)"""
)


def with_vectors(body: str) -> str:
    return VECTOR_CTES + "\n" + body


PARSE_FLAGGED_ROSTER_NAMES_SQL = "WITH" + ROSTER_CTES + "," + _FLAGGED + "\nSELECT * FROM flagged_parsed"
LOAD_WORD_VECTORS_SQL = "WITH" + _VOCAB + "\nSELECT * FROM vocab"
ROSTER_NAME_VECTORS_SQL = with_vectors("SELECT * FROM roster_vec")
SELLER_NAME_VECTORS_SQL = with_vectors("SELECT * FROM seller_vec")
COSINE_PAIRS_SQL = with_vectors("SELECT * FROM cosine_pairs")
LINK_BY_VECTOR_SQL = with_vectors("""
SELECT obs_manager, managername, match_records, CAST(len(match_records) AS INTEGER) AS match_count,
       CASE len(match_records) WHEN 0 THEN 'no_match' WHEN 1 THEN 'single' ELSE 'multiple' END AS status
FROM link_by_vector""")
VECTOR_MATCH_STATUS_COUNTS_SQL = with_vectors("""
SELECT count(*) AS embedded_managers,
       count(*) FILTER (WHERE len(match_records) > 1) AS multiple,
       count(*) FILTER (WHERE len(match_records) >= 1) AS matched,
       count(*) FILTER (WHERE len(match_records) = 0) AS unmatched
FROM link_by_vector""")
COSINE_TO_PROBE_SQL = with_vectors("""
SELECT c.obs_manager AS probe_obs_manager, c.record_number, c.distance FROM cosine c
WHERE c.obs_manager = (SELECT min(obs_manager) FROM roster_vec WHERE is_empty = 0)""")
FIRST_UNEMBEDDABLE_SELLERS_SQL = with_vectors("""
SELECT record_number, source_file, name FROM seller_vec WHERE is_empty = 1 ORDER BY record_number LIMIT 5""")
UNEMBEDDABLE_NAMES_SQL = with_vectors(f"""
, empty_rows AS (
  SELECT 'roster' AS side, obs_manager AS id, managername AS name FROM roster_vec WHERE is_empty = 1
  UNION ALL
  SELECT 'seller', record_number, name FROM seller_vec WHERE is_empty = 1),
empty_tokens AS (
  SELECT side, id, unnest(regexp_extract_all(lower(name), '{_TOKEN_RE}')) AS t FROM empty_rows),
missing AS (
  SELECT side, id, list_sort(list(DISTINCT t)) AS m FROM empty_tokens
  WHERE t NOT IN (SELECT token FROM vocab) GROUP BY side, id)
SELECT r.side, r.id, r.name, coalesce(m.m, []::VARCHAR[]) AS missing_tokens
FROM empty_rows r LEFT JOIN missing m ON m.side = r.side AND m.id = r.id""")
VOCABULARY_COVERAGE_SQL = with_vectors(f"""
SELECT token, sum(r) AS roster_rows, sum(s) AS seller_rows,
       token IN (SELECT token FROM vocab) AS in_vocabulary
FROM (SELECT unnest(list_distinct(regexp_extract_all(lower(managername), '{_TOKEN_RE}'))) AS token,
             1 AS r, 0 AS s FROM roster_vec
      UNION ALL
      SELECT unnest(list_distinct(regexp_extract_all(lower(name), '{_TOKEN_RE}'))), 0, 1 FROM seller_vec)
GROUP BY token""")
VECTOR_VS_SCORED_AGREEMENT_SQL = with_vectors("""
SELECT coalesce(v.obs_manager, s.obs_manager) AS obs_manager,
       coalesce(v.record_number, s.record_number) AS record_number,
       v.obs_manager IS NOT NULL AS in_vector, s.best_score, v.distance
FROM cosine_pairs v FULL OUTER JOIN (
  SELECT obs_manager, record_number, CAST(min(Scoring) AS INTEGER) AS best_score FROM link_scored
  WHERE sellerORowner = 'seller' GROUP BY 1, 2) s
ON v.obs_manager = s.obs_manager AND v.record_number = s.record_number""")

MANAGER_RECORD_COMPONENTS_SQL = "WITH RECURSIVE" + LINK_CTES[len("WITH"):] + """,
edges AS (SELECT DISTINCT obs_manager, source_file, record_number, sellerORowner FROM link_scored WHERE Scoring <= 2),
adj AS (SELECT DISTINCT a.obs_manager AS x, b.obs_manager AS y
        FROM edges a JOIN edges b USING (source_file, record_number, sellerORowner)),
reach(x, y) AS (SELECT x, y FROM adj UNION SELECT r.x, a.y FROM reach r JOIN adj a ON a.x = r.y)
SELECT x AS obs_manager, min(y) AS component_id, count(DISTINCT y) AS component_size FROM reach GROUP BY x"""

REJECTED_WORD_VECTORS_SQL = "WITH" + _VOCAB + """
SELECT token, CASE WHEN len(vector) <> (SELECT dim FROM vocab_dim) THEN 'wrong_dimension' ELSE 'non_finite' END AS reason
FROM word_vectors WHERE token NOT IN (SELECT token FROM vocab)"""

MANAGERS_WITHOUT_VECTOR_SQL = with_vectors("SELECT obs_manager, managername FROM roster_vec WHERE is_empty = 1")
