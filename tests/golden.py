"""A six-provider case small enough to work out by hand.

Specialties 1 clinica_medica, 2 pediatria, 3 cardiologia. Provider 5 has no
provider row (an orphan) and provider 6 prices nothing; provider 4 has no
certification. Ratings are (quality, facilities, attendance) in id order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clinirank.tables import SCHEMAS

T0 = datetime(2025, 1, 1)

PROVIDERS = [
    (1, "clinica um", "01001000", -23.5, -46.6, 35, True, True, T0),
    (2, "clinica dois", "01002000", -23.6, -46.7, 35, False, True, T0),
    (3, "hospital tres", "20000000", -22.9, -43.2, 33, False, False, T0),
    (4, "posto quatro", "20001000", -22.8, -43.1, 33, True, True, T0),
    (6, "clinica seis", "30000000", -19.9, -43.9, 31, False, False, T0),
]
SPECIALTIES = [(1, "Clínica médica", "clinica_medica"), (2, "Pediatria", "pediatria"), (3, "Cardiologia", "cardiologia")]
PROVIDER_SPECIALTIES = [(1, 1, 1), (2, 2, 1), (3, 1, 2), (4, 3, 2), (5, 2, 3), (6, 1, 4), (7, 2, 5)]
PROVIDER_CERTIFICATION = [(1, 1, 1), (2, 2, 1), (3, 1, 1), (4, 3, 2), (5, 1, 3), (6, 2, 5), (7, 1, 6)]
SERVICES = [
    (1, 1, "s1", "consulta", 100.0, "clinica_medica"),
    (2, 1, "s2", "retorno", 200.0, "clinica_medica"),
    (3, 1, "s3", "consulta", 50.0, "pediatria"),
    (4, 2, "s4", "consulta", 400.0, "clinica_medica"),
    (5, 2, "s5", "consulta", 300.0, "cardiologia"),
    (6, 3, "s6", "consulta", 150.0, "pediatria"),
    (7, 3, "s7", "retorno", 250.0, "pediatria"),
    (8, 4, "s8", "consulta", 100.0, "clinica_medica"),
    (9, 5, "s9", "consulta", 150.0, "pediatria"),
]
RATINGS = [
    (1, 1, 3, 3, 4, T0),
    (2, 2, 4, 5, 4, T0),
    (3, 2, 1, 2, 2, T0),
    (4, 3, 1, 2, 2, T0),
    (5, 4, 2, 3, 2, T0),
    (6, 5, 1, 1, 1, T0),
]

# Expected (service_comp, cost_comp, rating_comp, score) per provider, worked by hand.
CODED = {
    1: (10.0, 2 / 3, 3.0, 1.0),
    2: (5.0, 0.5, 4.0, 5.5 / (13 + 2 / 3 - 4)),
    3: (3.0, 0.0, 1.0, 0.0),
    4: (None, 1.0, 2.0, None),
    5: (None, 1.0, 1.0, None),
}
DOCUMENTED = {
    1: (10.0, 1.0, 10 / 3, 1.0),
    2: (5.0, 0.5, 3.0, 0.396552),
    3: (3.0, 0.0, 5 / 3, 0.0),
    4: (3.0, 1.0, 7 / 3, 0.172414),
    5: (None, 1.0, 1.0, None),
}


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    def make(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return {
        "health_provider": make("health_provider", PROVIDERS),
        "specialties": make("specialties", SPECIALTIES),
        "provider_specialties": make("provider_specialties", PROVIDER_SPECIALTIES),
        "provider_certification": make("provider_certification", PROVIDER_CERTIFICATION),
        "health_provider_services": make("health_provider_services", SERVICES),
        "service_evaluation": make("service_evaluation", RATINGS),
    }
