"""Access storage from executors through ``pyarrow.fs``, using the session's Hadoop configuration."""

import json
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import SparkSession

Resolver = Callable[[str], tuple[fs.FileSystem, str]]

# Maps Arrow S3 client options to the equivalent Hadoop S3A settings.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


def create_resolver(spark: SparkSession) -> Resolver:
    """Return a function that resolves a qualified Hadoop path to an Arrow file system and path, caching connections.

    Local mounts, ViewFS mount tables, and S3 and Azure with access keys use Arrow's native clients. Other
    stores and authentication methods use the Hadoop client, which requires libhdfs on the executors.
    The functions are nested so they are pickled by value and executors do not need this package installed.
    """
    settings = _get_storage_settings(spark)
    filesystem_cache = {}

    def connect(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
        container, _, host = authority.partition("@")
        s3_options = {
            option: settings.get(f"fs.s3a.bucket.{authority}.{name}")
            or settings.get(f"fs.s3a.{name}")
            for option, name in _S3_OPTIONS.items()
        }
        if scheme == "file":
            return fs.LocalFileSystem(), ""
        if scheme in ("s3", "s3a") and s3_options["access_key"]:
            return fs.S3FileSystem(**s3_options), authority
        if account_key := settings.get(f"fs.azure.account.key.{host}"):
            return (
                fs.AzureFileSystem(host.partition(".")[0], account_key=account_key),
                container,
            )
        return (
            fs.HadoopFileSystem(
                "default",
                0,
                extra_conf={**settings, "fs.defaultFS": f"{scheme}://{authority}"},
            ),
            "",
        )

    def resolve(uri: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = uri.partition(":")
        authority, _, path = rest.removeprefix("//").partition("/")
        mount_point = path if scheme == "viewfs" else ""
        while mount_point:
            if link_target := settings.get(
                f"fs.viewfs.mounttable.{authority or 'default'}.link./{mount_point}"
            ):
                return resolve(link_target.rstrip("/") + path.removeprefix(mount_point))
            mount_point = mount_point.rpartition("/")[0]
        if (scheme, authority) not in filesystem_cache:
            filesystem_cache[scheme, authority] = connect(scheme, authority)
        filesystem, base_path = filesystem_cache[scheme, authority]
        return filesystem, f"{base_path}/{path}"

    return resolve


def _get_storage_settings(spark: SparkSession) -> dict[str, str]:
    java_settings = (
        spark._jsparkSession.sessionState().newHadoopConf().getValByRegex(r"^d?fs\.")
    )
    settings_json = getattr(
        spark._jvm, "com.fasterxml.jackson.databind.ObjectMapper"
    )().writeValueAsString(java_settings)
    return json.loads(settings_json)
