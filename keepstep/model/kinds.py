"""Record kind definitions for game transactions, wallet transactions and players."""

from collections.abc import Iterable
from dataclasses import dataclass

from keepstep.model import tables
from keepstep.model.tables import LINEAGE_SCHEMA, Table, parse_column_types
from keepstep.model.vocabulary import LINE_KEY, ROW_KEY

TEXT = "string"
AMOUNT = "decimal(18,4)"
TIME = "timestamp"
FLAG = "boolean"

_SOFT_DELETE_SCHEMA = """is_source_deleted boolean, source_deleted_at timestamp,
    source_deleted_batch_id string, source_delete_reason string, source_reactivated_at timestamp,
    source_reactivated_batch_id string"""


@dataclass(frozen=True)
class RecordKind:
    """A record kind and its table definitions.

    `entities` lists its source entity names. The business key consists of the brand followed by
    `key_parts`, the last of which is the source ID column.
    """

    name: str
    entities: tuple[str, ...]
    key_parts: tuple[str, ...]
    main_amount: str
    date_field: str
    is_transaction: bool
    value_schema: str

    @property
    def values(self) -> dict[str, str]:
        """Mapping of source-provided column names to their types."""
        return parse_column_types(self.value_schema)

    @property
    def source_id(self) -> str:
        return self.key_parts[-1]

    @property
    def is_shared(self) -> bool:
        """Whether multiple entities share the tables, requiring a discriminator column."""
        return len(self.entities) > 1

    @property
    def staging(self) -> Table:
        """Staging table with one typed row per valid landed record."""
        transaction_type_ddl = "transaction_type string," if self.is_shared else ""
        schema = f"{LINEAGE_SCHEMA}, business_key string, {transaction_type_ddl} {self.value_schema}"
        return Table(f"staging_{self.name}", LINE_KEY, schema, "landed_at")

    @property
    def final(self) -> Table:
        """Final table with one row per business key and entity. Rows are only soft-deleted."""
        entity_ddl = "source_entity string," if self.is_shared else ""
        player_id_ddl = "player_id string," if self.is_transaction else ""
        return Table(
            f"final_{self.name}",
            ("id",),
            f"""id string, business_key string, {entity_ddl} {player_id_ddl} brand_key string,
            {self.value_schema}, {_SOFT_DELETE_SCHEMA}""",
        )

    @property
    def delete_history(self) -> Table:
        """Table of before-images of deleted rows. `deleted_by` identifies the batch or event."""
        return Table(
            f"delete_history_{self.name}",
            ("id", "deleted_by"),
            f"""id string, deleted_by string, batch_id string, business_key string,
            source_entity string, brand_key string, deleted_detected_at timestamp,
            {self.value_schema}, delete_reason string, delete_method string, old_row string""",
        )

    @property
    def versions(self) -> Table:
        """SCD Type 2 table with every version of each changed row and its validity period."""
        return Table(
            f"versions_{self.name}",
            (*ROW_KEY, "version"),
            f"""business_key string, source_entity string, version int, change_type string,
            batch_id string, valid_from timestamp, valid_to timestamp, is_current boolean,
            applied_in bigint, applied_at timestamp, id string, brand_key string,
            {self.value_schema}, {_SOFT_DELETE_SCHEMA}""",
        )


GAME = RecordKind(
    name="game_tx",
    entities=("gameTx",),
    key_parts=("platform", "external_id"),
    main_amount="bet_amount",
    date_field="createdDate",
    is_transaction=True,
    value_schema="""platform string, external_id string, round_id string, player_username string,
    provider_name string, game_name string, game_type string, bet_amount decimal(18,4),
    valid_bet decimal(18,4), payout_amount decimal(18,4), source_created_at timestamp,
    source_updated_at timestamp""",
)
WALLET = RecordKind(
    name="wallet_tx",
    entities=("deposits", "withdrawals"),
    key_parts=("platform", "reference_id"),
    main_amount="amount",
    date_field="transactionDate",
    is_transaction=True,
    value_schema="""platform string, reference_id string, player_username string,
    amount decimal(18,4), status string, payment_gateway string, domain string,
    source_created_at timestamp, source_updated_at timestamp""",
)
PLAYER = RecordKind(
    name="players",
    entities=("players",),
    key_parts=("player_username",),
    main_amount="wallet_balance",
    date_field="registeredDate",
    is_transaction=False,
    value_schema="""player_username string, player_external_id string, email string,
    mobile_number string, status string, is_active boolean, is_blocked boolean,
    is_verified boolean, wallet_balance decimal(18,4), source_created_at timestamp,
    source_updated_at timestamp""",
)
KINDS = (GAME, WALLET, PLAYER)
TRANSACTION_KINDS = (GAME, WALLET)


def kind_named(name: str) -> RecordKind:
    for kind in KINDS:
        if kind.name == name:
            return kind
    raise ValueError(f"kind must be one of {', '.join(kind.name for kind in KINDS)}")


def get_value_types(kinds: Iterable[RecordKind]) -> dict[str, str]:
    """Return the combined value column types of `kinds`. Columns outside a row's kind are null."""
    return {name: type_ for kind in kinds for name, type_ in kind.values.items()}


def get_entities(kinds: Iterable[RecordKind]) -> list[str]:
    return [entity for kind in kinds for entity in kind.entities]


FIRST_SIGHTINGS = Table(
    "first_sightings",
    (*ROW_KEY, *get_value_types(KINDS)),
    "source_entity string, business_key string, "
    + ", ".join(f"{name} {type_}" for name, type_ in get_value_types(KINDS).items()),
)
ALL_TABLES = (
    *(table for table in vars(tables).values() if isinstance(table, Table)),
    *(
        table
        for kind in KINDS
        for table in (kind.staging, kind.final, kind.delete_history, kind.versions)
    ),
    FIRST_SIGHTINGS,
)
