"""SQL expressions for building and parsing landing zone object keys."""

from keepstep.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, utc_day

# Key format: adjacent brand and entity partitions, followed by a batch_id partition at any depth.
_PARTITION_PATH_PATTERN = (
    r"(?s)(?:^|/)brand=([^/]+)/entity=([^/]+)/(?:.*/)?batch_id=([^/]+)/"
)
_PARTITION_COLUMNS = ("brand_key", "source_entity", "batch_id")
_COMPACT_TIME = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)([+-]\d\d)(\d\d)\z"
DATA_PREFIX = "raw/"
DATA_SUFFIX = ".jsonl.gz"


def is_data_file(key: str) -> str:
    """Check whether the key refers to a data file rather than a manifest or temporary object."""
    return f"(startswith({key}, '{DATA_PREFIX}') AND endswith({key}, '{DATA_SUFFIX}'))"


def parse_partition_columns(key: str) -> dict[str, str]:
    """Extract the brand, entity and batch ID from an object key. All three are null if any is missing."""
    return {
        column: f"nullif(regexp_extract({key}, r'{_PARTITION_PATH_PATTERN}', {group}), '')"
        for group, column in enumerate(_PARTITION_COLUMNS, start=1)
    }


def named_batch(key: str) -> str:
    """Extract the batch ID from an object key, or null if the key does not match the expected format."""
    return parse_partition_columns(key)["batch_id"]


def file_name(key: str) -> str:
    return f"substring_index({key}, '/', -1)"


def get_parent_prefix(key: str) -> str:
    """Return the key prefix up to and including the last slash."""
    return f"left({key}, length({key}) - length({file_name(key)}))"


def extract_partition_value(key: str, name: str) -> str:
    """Extract the value of the first `name=value` partition, or null if it is missing or empty."""
    return f"nullif(regexp_extract({key}, '(?:^|/){name}=([^/]*)/', 1), '')"


def parse_partition_time(text: str) -> str:
    """Parse a compact timestamp such as 20260830T080000+0800."""
    iso_text = f"regexp_replace({text}, r'{_COMPACT_TIME}', '$1-$2-$3T$4:$5:$6$7:$8')"
    return (
        f"IF({text} RLIKE r'{_COMPACT_TIME}', try_cast({iso_text} AS timestamp), NULL)"
    )


def parse_partition_date(text: str) -> str:
    return rf"IF({text} RLIKE r'^\d{{4}}-\d\d-\d\d\z', try_cast({text} AS date), NULL)"


def format_partition_time(timestamp: str) -> str:
    """Format a timestamp in compact UTC form, such as 20260830T000000+0000."""
    second_of_day = (
        f"(pmod(unix_micros({timestamp}), {MICROS_PER_DAY}) DIV {MICROS_PER_SECOND})"
    )
    return f"""format_string('%sT%02d%02d%02d+0000', replace(string({utc_day(timestamp)}), '-'),
        {second_of_day} DIV 3600, {second_of_day} DIV 60 % 60, {second_of_day} % 60)"""


def build_batch_prefix(prefix: str, date_field: str) -> str:
    """Build a batch's landing prefix from its ledger row."""
    return f"""concat({prefix}, '/source_system=provider_api', '/brand=', brand_key,
        '/entity=', source_entity, '/run_type=', run_type, '/date_field=', {date_field},
        '/window_from=', {format_partition_time("requested_from")},
        '/window_to=', {format_partition_time("requested_to")}, '/batch_id=', batch_id)"""


def decode_key(encoded_key: str) -> str:
    """URL-decode a key once, returning null for a malformed escape or invalid UTF-8.

    Spark decodes invalid UTF-8 to U+FFFD, so existing U+FFFD characters are masked before the check.
    """
    masked_key = rf"regexp_replace({encoded_key}, r'(?i)%EF%BF%BD|\x{{FFFD}}', '_')"
    return rf"""CASE WHEN {encoded_key} NOT RLIKE '%(?![0-9A-Fa-f]{{2}})'
        AND NOT contains(try_url_decode({masked_key}), '\uFFFD')
        THEN try_url_decode({encoded_key}) END"""
