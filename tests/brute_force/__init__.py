"""Row-by-row Python reference implementations of every exact result, independent of the library code."""

from collections.abc import Callable

from tests.brute_force import clients, logs, network, relays, senders

EXPECTED: dict[str, Callable[[str], list[tuple]]] = {
    name.removeprefix("expect_"): lambda folder, compute_expected=function: list(
        compute_expected(folder)
    )
    for module in (clients, logs, network, relays, senders)
    for name, function in vars(module).items()
    if name.startswith("expect_")
}
