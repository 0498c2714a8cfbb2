"""Standard notice templates for common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice and the key phrases a document must match exactly to be assigned ``label``."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that assign a label wherever they occur, without a template match.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Label, name and version of the GNU licenses.
_GNU_LICENSES = (
    ("agpl-3.0", "GNU Affero General Public License", "3"),
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
)

# Short and long names of the Creative Commons licenses.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}


def _gnu_notices(label: str, name: str, version: str) -> list[LicenseTemplate]:
    header = (
        f"you can redistribute it and/or modify it under the terms of the {name} as published by the "
        f"Free Software Foundation, either version {version} of the License"
    )
    texts = header, f"licensed under the {name}, version {version}"
    return [
        LicenseTemplate(label, text, (name, f"version {version}")) for text in texts
    ]


def _creative_commons_notices(short_name: str, long_name: str) -> list[LicenseTemplate]:
    names = f"CC {short_name} 4.0", f"Creative Commons {long_name} 4.0"
    return [
        LicenseTemplate(
            f"cc-{short_name.lower()}-4.0", f"licensed under {name}", (name,)
        )
        for name in names
    ]


TEMPLATES = (
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "permitted provided that"),
    ),
    LicenseTemplate(
        "cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("purpose with or without fee", "hereby granted"),
    ),
    LicenseTemplate("mit", "Licensed under the MIT License", ("MIT License",)),
    LicenseTemplate("mit", "Released under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    *(
        notice
        for license_info in _GNU_LICENSES
        for notice in _gnu_notices(*license_info)
    ),
    *(
        notice
        for names in _CREATIVE_COMMONS_LICENSES.items()
        for notice in _creative_commons_notices(*names)
    ),
)
