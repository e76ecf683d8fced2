"""Keep analytical tables in sync with sources that do not report deletes."""

from keepstep.model.kinds import GAME, KINDS, PLAYER, WALLET
from keepstep.model.layouts import BUILT_IN_LAYOUTS, Layout
from keepstep.sources.warehouse import Warehouse

__all__ = [
    "BUILT_IN_LAYOUTS",
    "GAME",
    "KINDS",
    "PLAYER",
    "WALLET",
    "Layout",
    "Warehouse",
]
