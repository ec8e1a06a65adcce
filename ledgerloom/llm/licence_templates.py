"""Default templates for the licence scan."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text. A match must contain all key phrases, or the full text if there are none."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Name-only templates for four licence families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Standard notices and opening clauses of public licences, with SPDX-style labels.
NOTICES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    *(
        Template(
            f"gpl-{version}.0",
            f"licensed under the GNU General Public License, version {version}",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    *(
        Template(
            f"gpl-{version}.0",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software "
            f"Foundation, either version {version} of the License",
            (
                "GNU General Public License",
                "Free Software Foundation",
                f"version {version}",
            ),
        )
        for version in (2, 3)
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template(
        "mit-text",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("Permission is hereby granted", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("Permission to use", "with or without fee"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    *(Template(f"cc-by-{terms}", f"CC BY-{terms}") for terms in ("nc", "nd", "sa")),
    Template("all-rights-reserved", "All rights reserved"),
)

DEFAULT_TEMPLATES = FAMILY_NAMES + NOTICES
