"""Site-specific report configuration. Pass modified copies to report on another site."""

from dataclasses import dataclass
from datetime import date

# Default run date. Jobs never read the system clock, so every run is reproducible.
DEFAULT_AS_OF = date(2024, 3, 26)


@dataclass(frozen=True)
class CallRules:
    """Rules for interpreting call records: time zone, dial plan and report labels."""

    utc_offset_hours: int = -5
    menu_token: str = "P_EDU"
    agent_phone_prefix: str = "CSF"
    outside_number_length: int = 7
    longest_valid_days: int = 500

    # Numbers that route to agents but are not assigned to any one agent.
    shared_lines: tuple[str, ...] = ("30890", "30990", "20001")
    switchboards: tuple[tuple[str, str], ...] = (
        ("30990", "CENTRAL P_EDU"),
        ("20001", "CENTRAL GENERAL"),
    )

    # Route classes and their billing labels: mobile, long distance and local. The first match wins.
    destinations: tuple[tuple[str, str], ...] = (
        ("PTT_CELL_HQ", "CEL"),
        ("PTT_LDN_HQ", "DDN"),
        ("PTT_LOCAL", "LOC"),
    )
    other_destination: str = "NA"
    missing_destination: str = "CEL"

    # If a call leg has no origination time, fall back to its disconnect time instead of the Unix epoch.
    origination_fallback: bool = False
    # Show the switchboard of answered inbound calls in the diversion column, instead of 'R'.
    keep_switchboard_label: bool = False

    @property
    def utc_offset_seconds(self) -> int:
        return self.utc_offset_hours * 3600


@dataclass(frozen=True)
class TicketRules:
    """Rules for labelling and classifying tickets."""

    # Status codes included in the reports, with their labels.
    statuses: tuple[tuple[int, str], ...] = (
        (1, "Nuevo"),
        (2, "En curso (asignada)"),
        (3, "En curso (planificado)"),
        (4, "Pendiente"),
        (5, "Resuelto"),
        (6, "Cerrado"),
    )

    # Classification rules as (category level, substring to match, class). The first match wins.
    classes: tuple[tuple[int, str, str], ...] = (
        (1, "PERÚEDUCA", "PerúEduca"),
        (1, "CUENTAS WORKSPACE", "CUENTAS GOOGLE WORKSPACE"),
        (1, "OTROS", "OTROS"),
        (2, "TECNOLÓGICA", "TABLETAS"),
        (2, "PEDAGÓGICA", "APRENDO EN CASA"),
    )
    unclassified: str = "SIN DEFINICION"
    fold_accents: bool = True

    telephone_source: str = "Teléfono"
    requester_separator: str = "$$##$$"


CALL_RULES = CallRules()
TICKET_RULES = TicketRules()
