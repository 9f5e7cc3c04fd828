"""Business constants of the dispatch service, gathered in one place."""

from __future__ import annotations

from dataclasses import dataclass

# The standard as-of instant of a dispatch tick and the run it belongs to.
DEFAULT_T = "2025-05-31 23:50:00"
DEFAULT_RUN_ID = 13248
DEFAULT_BATCH_ID = 92
# When dispatch run 1 took place; one follows every so many minutes.
FIRST_RUN_AT = "2025-03-01 00:00:00"
RUN_MINUTES = 10
# End of validity written on a newly opened version.
OPEN_END = "9999-12-31 00:00:00"


@dataclass(frozen=True)
class Settings:
    """Constants the fulfilment database and the courier agree on."""

    # Courier code of the main courier in order_info.courier_service.
    courier: int = 1
    # doc_out.status of a document whose parcels are assembled.
    assembled_status: int = 8
    # client_props item holding the client's web-site name.
    site_name_property: int = 1419
    # Delivery window used when the order gives none (hours of the day).
    default_time_from: int = 10
    default_time_to: int = 18
    # Fixed request fields: dispatch warehouse ("Moscow") and cargo type ("goods").
    warehouse: str = "Москва"
    cargo_type: str = "Товары"
    # Prefix of the tracking number built from an accepted order number.
    tracking_prefix: str = "Fresh"
    # client_settings name of the courier's API key.
    api_key_setting: str = "courier.api_key"
    # Subject prefix of an alert about a rejected order.
    alert_prefix: str = "Error COURIER"
    # The courier's status text for a delivered parcel ("Delivered").
    delivered_status: str = "Доставлен"
    # The courier's status text for a parcel on its way back ("Return").
    returned_status: str = "Возврат"
    # End of validity of an open version.
    open_end: str = OPEN_END


DEFAULTS = Settings()
