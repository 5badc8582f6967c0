"""Names and standard notices of common licenses, keyed by SPDX identifier."""

_GNU_NOTICE = "{name} as published by the Free Software Foundation, either version {version} of the License"
# GNU licenses as (abbreviation, name, versions).
_GNU = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
# Creative Commons license conditions and the combinations in use.
_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_COMBINATIONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")

NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ),
    "ISC": (
        "the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License - v 2.0"),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"),
    "LicenseRef-All-Rights-Reserved": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Todos os direitos reservados",
    ),
    **{
        f"{abbreviation}-{float(version)}": (
            f"{name}, version {version}",
            f"{name} v{version}",
            f"SPDX-License-Identifier: {abbreviation}-{float(version)}",
            _GNU_NOTICE.format(name=name, version=version),
        )
        for abbreviation, name, versions in _GNU
        for version in versions
    },
    **{
        f"CC-{terms}-{version}": (
            f"CC {terms} {version}",
            f"Creative Commons {'-'.join(map(_CONDITIONS.get, terms.split('-')))} {version}",
            f"creativecommons.org/licenses/{terms}/{version}",
        )
        for terms in _COMBINATIONS
        for version in ("3.0", "4.0")
    },
}
