"""Domain constants and identifier formats. Values are stored in Italian in the data."""

# Identifier formats: A stands for an uppercase letter, 9 for a digit.
TAX_CODE_MASK = "AAAAAA99A99A999A"
PLATE_MASK = "AA999AA"
CONTRACT_MASK = "AAA9999999"
LICENCE_MASK = "AA9999999A"
WAYBILL_MASK = "AAAA999999"
TRACKING_MASK = "9999999999"

# Vehicle types (van, rigid truck, semi, truck and trailer) with their load limits, and the makes.
LOAD_LIMITS = {"furgone": 100, "motrice": 200, "bilico": 450, "autotreno": 700}
VEHICLE_TYPES = tuple(LOAD_LIMITS)
MAKES = ("Mercedes", "Iveco", "Scania", "Daf")

# Licence classes from lowest to highest. Each covers VEHICLE_TYPES up to and including its index.
LICENCE_CLASSES = ("B1", "C1", "C", "CE")

# Office roles with their minimum monthly pay, and the minimum for all other employees.
SECRETARY = "Segretario"
MANAGER = "Manager"
DIRECTOR = "Direttore"
ROLE_MIN_PAY = {
    SECRETARY: 1200,
    MANAGER: 1300,
    "Analista": 1950,
    "Legale": 2300,
    DIRECTOR: 3000,
}
ROLES = tuple(ROLE_MIN_PAY)
BASE_MIN_PAY = 1200

# Contract types. Permanent contracts have no duration; temporary contracts require one.
PERMANENT = "Indeterminato"
FIXED_TERM = "Determinato"
TEMPORARY_TYPES = (FIXED_TERM, "Part-time", "Apprendistato")

# Exclusive lower bound for contract and attendance dates.
DATE_FLOOR = "1990-01-01"
