"""Column expressions for call record fields. An epoch of 0 means the event did not occur."""

from pyspark.sql import Column
from pyspark.sql.functions import length, when

from deskline.functions.clock import DAY
from deskline.functions.text import first_match
from deskline.settings import CallRules

ANSWERED = "R"
ABANDONED = "A"


def is_epoch(text: Column) -> Column:
    """Return whether ``text`` consists of 1 to 10 ASCII digits. The result is never null."""
    return text.isNotNull() & text.rlike(r"\A[0-9]{1,10}\z")


def ringing_end(connect_time: Column, disconnect_time: Column) -> Column:
    """Return when a call leg stopped ringing: the connect time, or the disconnect time if unanswered."""
    return when(connect_time == 0, disconnect_time).otherwise(connect_time)


def valid_seconds(duration: Column, rules: CallRules) -> Column:
    """Return the duration modulo one day, or null if it is negative or implausibly long."""
    max_seconds = (rules.longest_valid_days + 1) * DAY - 1
    return when(duration.between(0, max_seconds), duration % DAY)


def is_answered(talk_seconds: Column) -> Column:
    """Return false only for a talk time of exactly 0. An invalid (null) talk time counts as answered."""
    return ~talk_seconds.eqNullSafe(0)


def answer_flag(answered: Column) -> Column:
    return when(answered, ANSWERED).otherwise(ABANDONED)


def is_outside_number(number: Column, rules: CallRules) -> Column:
    return length(number) >= rules.outside_number_length


def is_menu_device(device: Column, rules: CallRules) -> Column:
    """Match the menu token as a case-sensitive substring. LIKE would treat its underscore as a wildcard."""
    return device.contains(rules.menu_token)


def destination_class(route_class: Column, rules: CallRules) -> Column:
    """Map a route class to its billing label."""
    cases = [
        (route_class.contains(token), label) for token, label in rules.destinations
    ]
    return first_match(
        [(route_class.isNull(), rules.missing_destination), *cases],
        rules.other_destination,
    )


def switchboard_label(dialled_number: Column, rules: CallRules) -> Column:
    """Map a dialled number to its switchboard label, or '' for a direct call."""
    return first_match(
        [(dialled_number == number, label) for number, label in rules.switchboards], ""
    )


def diversion_label(
    dialled_number: Column, answered: Column, rules: CallRules
) -> Column:
    """Return the inbound report's diversion column, which is empty for abandoned calls."""
    label = (
        switchboard_label(dialled_number, rules)
        if rules.keep_switchboard_label
        else ANSWERED
    )
    return when(answered, label).otherwise("")
