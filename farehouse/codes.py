"""Named constants for the codes in the trip record data dictionary."""

# payment_type
CARD, CASH, NO_CHARGE, DISPUTE, UNKNOWN, VOIDED = range(1, 7)
PAYMENT_TYPES = {
    CARD: "card",
    CASH: "cash",
    NO_CHARGE: "no_charge",
    DISPUTE: "dispute",
    UNKNOWN: "unknown",
    VOIDED: "voided",
}

# ratecodeid for standard metered trips
STANDARD_RATE = 1
