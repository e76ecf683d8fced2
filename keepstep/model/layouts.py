"""Payload layouts that map JSON fields to staging columns.

A feed's config selects its layout in the `adapter` column. Onboarding a provider only requires
a new `Layout`, with no other code changes.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import combinations

from keepstep.model.kinds import GAME, PLAYER, WALLET, RecordKind, kind_named


@dataclass(frozen=True)
class Layout:
    """A mapping from staging columns to JSON field paths, using dot notation for nested fields.

    Unmapped columns are null. A fallback layout also applies to feeds of its kind that have no
    adapter.
    """

    name: str
    kind: RecordKind
    members: Mapping[str, str]
    is_fallback: bool = False

    def __post_init__(self) -> None:
        unknown_columns = sorted(set(self.members) - set(self.kind.values))
        if unknown_columns:
            raise ValueError(
                f"{self.kind.staging.name} has no column {', '.join(unknown_columns)}"
            )
        if self.kind.source_id not in self.members:
            raise ValueError(f"layout {self.name} must map {self.kind.source_id}")
        for left_path, right_path in combinations(self.members.values(), 2):
            if _members_conflict(left_path.split("."), right_path.split(".")):
                raise ValueError(
                    f"layout {self.name} cannot read both {left_path} and {right_path}"
                )

    def as_fallback(self) -> "Layout":
        return replace(self, is_fallback=True)

    @classmethod
    def from_config(cls, config: Mapping) -> "Layout":
        """Build a layout from `{"name": ..., "kind": "game_tx", "members": {...}}`."""
        return cls(**{**config, "kind": kind_named(config["kind"])})


def _members_conflict(left_path: list[str], right_path: list[str]) -> bool:
    """Return whether one path is nested under the other, or their first mismatch is only in case."""
    for left, right in zip(left_path, right_path):
        if left != right:
            return left.lower() == right.lower()
    return len(left_path) != len(right_path)


# Field mappings for the supported providers.
BUILT_IN_LAYOUTS = (
    Layout(
        "game_nested",
        GAME,
        {
            "platform": "platform.name",
            "external_id": "id",
            "round_id": "vendorRoundId",
            "player_username": "member.name",
            "provider_name": "game.provider",
            "game_name": "game.name",
            "game_type": "game.type",
            "bet_amount": "bet",
            "valid_bet": "validBet",
            "payout_amount": "payout",
            "source_created_at": "dateTimeCreated",
            "source_updated_at": "dateTimeLastUpdated",
        },
    ),
    Layout(
        "game_flat",
        GAME,
        {
            "external_id": "TransactionID",
            "player_username": "PlayerAccount",
            "provider_name": "GameProvider",
            "game_name": "GameName",
            "bet_amount": "TotalStakes",
            "payout_amount": "TotalWins",
            "source_created_at": "GameDate",
            "source_updated_at": "UpdateDateTime",
        },
    ),
    Layout(
        "wallet",
        WALLET,
        {
            "platform": "platform",
            "reference_id": "referenceId",
            "player_username": "username",
            "amount": "amount",
            "status": "status",
            "payment_gateway": "paymentGateway",
            "domain": "domain",
            "source_created_at": "transactionDate",
            "source_updated_at": "updatedAt",
        },
    ),
    Layout(
        "player",
        PLAYER,
        {
            "player_username": "username",
            "player_external_id": "playerId",
            "email": "email",
            "mobile_number": "mobile",
            "status": "status",
            "is_active": "isActive",
            "is_blocked": "isBlocked",
            "is_verified": "isVerified",
            "wallet_balance": "balance",
            "source_created_at": "registeredDate",
            "source_updated_at": "updatedAt",
        },
    ),
)


def get_layouts_for_kinds(
    kinds: Iterable[RecordKind], layouts: Iterable[Layout] = BUILT_IN_LAYOUTS
) -> list[Layout]:
    return [layout for layout in layouts if layout.kind in kinds]


def get_layout_kinds(layouts: Iterable[Layout]) -> list[RecordKind]:
    return list(dict.fromkeys(layout.kind for layout in layouts))
