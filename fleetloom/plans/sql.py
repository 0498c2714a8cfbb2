"""Building blocks for the DuckDB reference queries that produce expected test results.

The queries reimplement the business rules as directly as possible instead of importing them, so that
a bug in a job or its configuration is not repeated here. Timestamps are timezone-naive UTC.
"""

RUN_TIME = "TIMESTAMP '2026-07-01 00:00:00'"
BOWSER_DEVICE_IDS = "(SELECT printf('dv_%015d', n) FROM range(1, 11) numbers(n))"

# Whitespace to trim from null-like strings, and the tokens treated as null.
_WHITE_SPACE = " || ".join(
    f"chr({code})" for code in range(0x3001) if chr(code).isspace()
)
_NULL_TOKENS = (
    "('', 'null', 'NULL', 'Null', 'nan', 'NaN', 'NAN', 'none', 'None', 'NONE')"
)

# Noise words removed from company names.
NOISE_WORDS = """['automotive', 'co', 'company', 'corp', 'corporation', 'group', 'inc', 'india', 'industries',
    'limited', 'ltd', 'motor', 'motors', 'private', 'pvt', 'vehicle', 'vehicles']"""

# Manufacturer alias rules in priority order, each with its keywords and the minimum number of matches.
MAKER_RULES = """(VALUES
    (1, 'maruti suzuki', ['maruti', 'suzuki'], 1), (2, 'tata motors', ['tata', 'tat'], 1),
    (3, 'mahindra', ['mahindra'], 1), (4, 'ashok leyland', ['ashok', 'leyland'], 2),
    (5, 'bharat benz', ['bharat', 'benz'], 2), (6, 'hyundai', ['hyundai', 'hundai'], 1),
    (7, 'toyota', ['toyota', 'kirloskar'], 1), (8, 'volvo', ['volvo'], 1), (9, 'honda', ['honda'], 1),
    (10, 'isuzu', ['isuzu'], 1), (11, 'force motors', ['force'], 1), (12, 'eicher', ['eicher'], 1)
) rules(rule_no, result, words, needed)"""


def is_null_like(text: str) -> str:
    return f"(trim({text}, {_WHITE_SPACE}) IN {_NULL_TOKENS})"


def scrubbed(text: str) -> str:
    return f"CASE WHEN NOT {is_null_like(text)} THEN {text} END"


def not_nan(number: str) -> str:
    return f"CASE WHEN NOT isnan({number}) THEN {number} END"


def valid_epoch(epoch: str) -> str:
    return f"CASE WHEN {epoch} BETWEEN 0 AND 9223372036 THEN {epoch} END"


def nonzero_epoch(epoch: str) -> str:
    return f"CASE WHEN {epoch} BETWEEN 1 AND 9223372036 THEN {epoch} END"


def epoch_to_timestamp(epoch: str) -> str:
    return f"make_timestamp({valid_epoch(epoch)} * 1000000)"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def to_ist(timestamp: str) -> str:
    return f"{timestamp} + INTERVAL 330 MINUTE"


def tokens(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[a-z0-9]+')"


def cleaned(text: str) -> str:
    filtered_tokens = f"list_filter({tokens(text)}, lambda token: NOT list_contains({NOISE_WORDS}, token))"
    return f"nullif(list_aggregate({filtered_tokens}, 'string_agg', ' '), '')"


def rule_matches(text: str) -> str:
    return f"len(list_filter(words, lambda word: contains({text}, word))) >= needed"


def canonical_maker(text: str) -> str:
    first_match = (
        f"SELECT arg_min(result, rule_no) FROM {MAKER_RULES} WHERE {rule_matches(text)}"
    )
    return f"coalesce(({first_match}), string_split({text}, ' ')[1])"


def status_label(code: str) -> str:
    return f"CASE {code} WHEN 1 THEN 'Activated' WHEN 0 THEN 'Deactivated' WHEN 4 THEN 'UAT' END"


def is_bowser(device_id: str) -> str:
    return f"coalesce({device_id} IN {BOWSER_DEVICE_IDS}, false)"


def is_spreadsheet(file_name: str) -> str:
    return f"coalesce(ends_with({file_name}, '.xlsx'), false)::BIGINT"


def is_invalid_integer(number: str) -> str:
    is_int64 = f"{number} = floor({number}) AND {number} >= -pow(2, 63) AND {number} < pow(2, 63)"
    return f"coalesce(NOT isnan({number}) AND NOT ({is_int64}), false)"


_ROW_VALUES = "list_value(UNPACK(COLUMNS(*)::VARCHAR))"
NULL_COUNT = f"(len({_ROW_VALUES}) - list_count({_ROW_VALUES}))::INT"

STATUS_COUNTS = """count(*) FILTER (status = 1) AS activated, count(*) FILTER (status = 0) AS deactivated,
    count(*) FILTER (status = 4) AS uat, count(*) FILTER (status IS NULL OR status NOT IN (0, 1, 4)) AS other_status"""

VEHICLES_WITH_MAKERS = f"""(
    SELECT *, {canonical_maker("cleaned")} AS maker FROM (SELECT *, {cleaned("maker_description")} AS cleaned FROM entities)
)"""

CURRENT_CLIENTS = """(
    FROM client_details WHERE login_id IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY login_id)
)"""

SERVICE_PERIODS = f"""(
    SELECT *, {nonzero_epoch("activated_at")} AS came, {nonzero_epoch("deactivated_at")} AS went
    FROM entities WHERE came IS NOT NULL AND (went IS NULL OR went >= came)
)"""

PARSED_SETTINGS = f"""(
    SELECT uniqueid, algo_params, {to_utc("created_at")} AS created_at, {to_utc("updated_at")} AS updated_at, object,
           CASE WHEN regexp_full_match(member, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?')
                THEN member::DOUBLE END AS threshold,
           CASE WHEN threshold IS NOT NULL THEN 'ok'
                WHEN (algo_params <> '' AND document IS NULL) OR member <> 'NaN' THEN 'unreadable'
                ELSE 'missing' END AS outcome
    FROM (
        SELECT *, list_last(list_where(json_extract_string(object, '$.*'),
                  list_transform(json_keys(object), lambda name: name = 'overallThreshold'))) AS member
        FROM (
            SELECT *, CASE WHEN json_valid(algo_params) THEN algo_params END AS document,
                   CASE WHEN json_type(document) = 'OBJECT' THEN document END AS object
            FROM vehicle_algo_details
        )
    )
)"""

SETTINGS_ORDER = (
    "updated_at DESC NULLS LAST, created_at NULLS LAST, algo_params NULLS LAST"
)

CURRENT_SETTINGS = f"""(
    FROM {PARSED_SETTINGS} QUALIFY row_number() OVER (PARTITION BY uniqueid ORDER BY {SETTINGS_ORDER}) = 1
)"""

DISTINCT_CHANGES = "(SELECT DISTINCT * FROM entity_changes)"

MERGED_VEHICLES = f"""(
    SELECT * FROM entities WHERE entity_id NOT IN (SELECT entity_id FROM entity_changes)
    UNION ALL
    SELECT * EXCLUDE (change_id, op, extracted_at) FROM {DISTINCT_CHANGES}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY entity_id) AND op <> 'delete'
)"""
