"""Fixed values the transforms must use exactly."""

# Area names of the generation feed that are not areas of the star (exact text).
EXCLUDED_GEN_AREAS = ("Pacific", "Puerto Rico")
# Fuel descriptions dropped from generation because two fuel codes share them (exact text).
EXCLUDED_GEN_FUELS = ("biomass",)
# Gas product names and the fuel code each one stands for.
GAS_PRODUCT_CODES = {"Natural Gas": "NG"}
